"""Shingle (word n-gram) sets, their MinHash sketches, and pairwise intersections within a block."""

import numpy as np
import pyarrow as pa
import xxhash

from editpulse.llm.batches import (
    unique_per_segment,
    binary_array,
    sizes_to_offsets,
    run_starts,
)
from editpulse.llm.words import TokenizedTexts, splitmix64_mix, odd_constants

# Number of one-byte tokens per sketch. Each hashes the minimum shingle of one random permutation.
SKETCH_SIZE = 128

SUMMARY_SCHEMA = "doc_id bigint, shingles bigint, fingerprint binary, sketch binary"

# Maximum number of cells in each incidence matrix used to compute intersection sizes.
_MAX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct `width`-word shingles, and the per-text offsets.

    A text shorter than `width` words yields one shingle of all its words, or none if it is blank.
    """
    words = TokenizedTexts(texts)
    remaining = words.remaining()
    starts = np.flatnonzero((remaining >= width) | (words.positions() == 0))
    available_words = remaining[starts]
    hashes = np.zeros(len(starts), np.uint64)
    for i, multiplier in enumerate(odd_constants(width, 0)):
        hashes += (
            words.hashes.take(starts + i, mode="clip")
            * multiplier
            * (available_words > i)
        )
    return unique_per_segment(
        splitmix64_mix(hashes), np.searchsorted(starts, words.first)
    )


def summarise(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each shingle set's size, 128-bit hash and MinHash sketch, as in `SUMMARY_SCHEMA`."""
    hashes, offsets = shingle_sets(batch["text"], width)
    sizes = np.diff(offsets)
    hashes32 = hashes.astype(np.uint32)
    minhashes = np.zeros((len(sizes), SKETCH_SIZE), np.uint64)
    for i, multiplier in enumerate(odd_constants(SKETCH_SIZE, 2).astype(np.uint32)):
        minhashes[sizes > 0, i] = np.minimum.reduceat(
            hashes32 * multiplier, offsets[:-1][sizes > 0]
        )
    tokens = splitmix64_mix(minhashes).astype(np.uint8).ravel()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "shingles": sizes,
            "fingerprint": list(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
            ),
            "sketch": binary_array(
                tokens, sizes_to_offsets(np.full(len(sizes), SKETCH_SIZE))
            ),
        }
    )


def intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each `left` set with each `right` set.

    `values` is the concatenation of all sets, and `sizes` holds their lengths.
    """
    order = np.argsort(values)
    counts = np.diff(run_starts(values[order]), append=len(values))
    shared_counts = counts[counts > 1]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[np.repeat(counts > 1, counts)]]
    columns = np.repeat(np.arange(len(shared_counts)), shared_counts)

    intersections = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MAX_CELLS // len(sizes))
    for start in range(0, len(shared_counts), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, len(shared_counts) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections


def jaccard_similarities(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of each `left`/`right` pair. Texts must not be blank."""
    hashes, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    intersections = intersection_sizes(hashes, sizes, left, right)
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. `adjacency` must be symmetric."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return roots
