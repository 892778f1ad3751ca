"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue. For
any two positions, there is a common shift smaller than the period that puts both on cover
positions. Short windows (anchors) are hashed only at cover positions, yet any two equal full-length
windows contain the same anchor at the same offset. Each duplicate anchor is then extended to the
full windows containing it, and those are compared. Text without a duplicate anchor needs no further
comparison, and occurrences are grouped by key rather than compared pairwise.

Occurrences are shuffled as packed arrays, one row per batch and bucket. The number of buckets
scales with the size of the corpus.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from editpulse.llm.batches import (
    Batches,
    binary_array,
    to_bytes_and_offsets,
    count_per_segment,
    range_coverage_mask,
    map_text_batches,
    sizes_to_offsets,
    chunk_batches,
    run_starts,
)
from editpulse.llm.corpus import texts_by_id
from editpulse.llm.words import TokenizedTexts, splitmix64_mix
from editpulse.session import shuffle_partitions

# Input text per bucket: about 400,000 anchors, and at most 4 million windows.
TEXT_BYTES_PER_BUCKET = 8 << 20

# Bytes of a bucket that a task buffers before emitting the duplicates found so far.
BYTES_PER_COMPARISON = 32 << 20

_OCCURRENCE_SCHEMA = (
    "bucket int, doc_id binary, position binary, key binary, repeated binary"
)
_MARK_SCHEMA = "bucket int, doc_id binary, position binary"
_RANGE_SCHEMA = "doc_id bigint, firsts array<int>, lasts array<int>"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small set of residues whose differences give every residue modulo `period`.

    The cover is minimal for short periods and has about 2 sqrt(period) residues for long ones.
    """
    if period > 31:
        step = int(period**0.5)
        return tuple(
            sorted({*range(step), *(n % period for n in range(0, period + step, step))})
        )
    subsets_by_size = (
        itertools.combinations(range(1, period), size) for size in range(period)
    )
    candidates = (
        (0, *subset) for subset in itertools.chain.from_iterable(subsets_by_size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the arrays into binary columns, with one row per bucket."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = run_starts(bucket[order])
    offsets = np.append(starts, len(order))
    arrays = {
        name: binary_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int32)} | arrays)


def _group_by_bucket(rows: DataFrame) -> GroupedData:
    return rows.repartitionById(
        shuffle_partitions(rows.sparkSession), "bucket"
    ).groupBy("bucket")


def _unpack_column(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return to_bytes_and_offsets(rows[column].combine_chunks())[0].view(kind)


def _flag_duplicates(
    key: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> tuple:
    """Return two masks: whether each key occurs earlier, and whether it occurs more than once."""
    order = np.argsort(key)
    group_starts = run_starts(key[order])
    sizes = np.diff(group_starts, append=len(key))
    doc_id, position = doc_id[order], position[order]
    in_first_doc = doc_id == np.repeat(np.minimum.reduceat(doc_id, group_starts), sizes)
    position = np.where(in_first_doc, position, np.iinfo(position.dtype).max)
    is_repeat, has_duplicates = np.empty((2, len(key)), bool)
    is_repeat[order] = position != np.repeat(
        np.minimum.reduceat(position, group_starts), sizes
    )
    has_duplicates[order] = np.repeat(sizes > 1, sizes)
    return is_repeat, has_duplicates


def _marked_ranges(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-wide indices of the first and last word of each marked range."""
    offsets = words.first[:-1].repeat(
        batch["firsts"].value_lengths().fill_null(0).to_numpy()
    )
    return tuple(
        offsets + batch[name].flatten().to_numpy() for name in ("firsts", "lasts")
    )


@dataclass(frozen=True)
class _SubstringSearch:
    """Executor-side steps of the duplicate substring search."""

    window: int
    period: int
    cover: tuple[int, ...]
    buckets: int

    def anchors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the occurrences of the short windows that start at cover positions."""
        words = TokenizedTexts(batch["text"])
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), self.cover)[
            words.positions() % self.period
        ]
        starts = np.flatnonzero(in_cover & (words.remaining() >= width))
        return self._occurrences(batch, words, starts, width, anchors=True)

    def extensions(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the occurrences of the full windows that contain a marked anchor."""
        words = TokenizedTexts(batch["text"])
        firsts, lasts = _marked_ranges(batch, words)
        is_candidate = range_coverage_mask(
            np.maximum(firsts - self.period + 1, 0), lasts + 1, len(words)
        )
        starts = np.flatnonzero(is_candidate & (words.remaining() >= self.window))
        return self._occurrences(batch, words, starts, self.window, anchors=False)

    def marks(self, occurrences: Batches, anchors: bool) -> Batches:
        """Yield a bucket's duplicates, keeping only each key's earliest occurrence in memory."""
        key_dtype = np.uint32 if anchors else np.uint64
        dtypes = {
            "key": key_dtype,
            "doc_id": np.int64,
            "position": np.int32,
            "repeated": np.bool_,
        }
        state = {name: np.empty(0, dtype) for name, dtype in dtypes.items()}
        for chunk in chunk_batches(occurrences, BYTES_PER_COMPARISON):
            for name, dtype in dtypes.items():
                state[name] = np.concatenate(
                    [state[name], _unpack_column(chunk, name, dtype)]
                )
            is_repeat, has_duplicates = _flag_duplicates(
                state["key"], state["doc_id"], state["position"]
            )
            state["repeated"] |= has_duplicates & anchors
            yield self._by_document(state, is_repeat)
            state = {name: values[~is_repeat] for name, values in state.items()}
        yield self._by_document(state, state["repeated"])

    def remove(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Remove the marked windows from each text."""
        words = TokenizedTexts(batch["text"])
        firsts, lasts = _marked_ranges(batch, words)
        ends = lasts + self.window
        text_ends = words.offsets[words.owner[firsts] + 1]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends], text_ends
        )
        boundaries = np.column_stack([words.starts[firsts], byte_ends]).ravel()
        segment_sizes = np.diff(boundaries, prepend=0, append=len(words.data))
        keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        offset_shifts = sizes_to_offsets(segment_sizes[1::2])[
            np.searchsorted(firsts, words.first)
        ]
        deduped_texts = binary_array(
            words.data[keep_mask], words.offsets - offset_shifts
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": count_per_segment(
                    range_coverage_mask(firsts, ends, len(words)), words.first
                ),
                "text": deduped_texts.cast(pa.string()),
            }
        )

    def _occurrences(
        self,
        batch: pa.RecordBatch,
        words: TokenizedTexts,
        starts: np.ndarray,
        width: int,
        anchors: bool,
    ) -> pa.RecordBatch:
        doc_id = batch["doc_id"].to_numpy()[words.owner[starts]]
        position = words.positions()[starts].astype(np.int32)
        key = words.window_hashes(starts, width)
        is_repeat, has_duplicates = _flag_duplicates(key, doc_id, position)
        if anchors:
            # An anchor hash collision only costs an extra extension, so a 32-bit key is enough.
            bucket_hash = key >> 32
            key = key.astype(np.uint32)
        else:
            bucket_hash = words.window_hashes(starts, width, seed=1)
        # Repeats within the batch are known duplicates, so spread them across buckets to avoid
        # skew. A passage found in every document then sends one occurrence per batch to its bucket.
        bucket_hash[is_repeat] = splitmix64_mix(
            splitmix64_mix(doc_id[is_repeat].view(np.uint64))
            + position[is_repeat].view(np.uint32)
        )
        columns = {"doc_id": doc_id, "position": position, "key": key}
        return _pack_by_bucket(
            bucket_hash % self.buckets,
            **columns,
            repeated=has_duplicates if anchors else is_repeat
        )

    def _by_document(
        self, occurrences: dict[str, np.ndarray], mask: np.ndarray
    ) -> pa.RecordBatch:
        doc_id = occurrences["doc_id"][mask]
        position = occurrences["position"][mask]
        bucket_hash = splitmix64_mix(doc_id.view(np.uint64))
        return _pack_by_bucket(
            bucket_hash % self.buckets, doc_id=doc_id, position=position
        )


def _merge_marks_into_ranges(marks: pa.Table, reach: int) -> pa.Table:
    """Merge each document's marks at most `reach` apart into ranges (`firsts` and `lasts`)."""
    doc_id = _unpack_column(marks, "doc_id", np.int64)
    position = _unpack_column(marks, "position", np.int32)
    order = np.lexsort((position, doc_id))
    doc_id, position = doc_id[order], position[order]
    is_boundary = (doc_id[1:] != doc_id[:-1]) | (np.diff(position) > reach)
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    doc_starts = run_starts(doc_id[is_start])
    offsets = pa.array(np.append(doc_starts, is_start.sum()), pa.int32())
    return pa.table(
        {
            "doc_id": doc_id[is_start][doc_starts],
            "firsts": pa.ListArray.from_arrays(offsets, position[is_start]),
            "lasts": pa.ListArray.from_arrays(offsets, position[is_end]),
        }
    )


def _find_repeated_ranges(
    texts: DataFrame, search: _SubstringSearch, anchors: bool
) -> DataFrame:
    """Find each document's ranges of anchors that occur elsewhere, or windows that occur earlier.

    Marks whose word spans touch or overlap are merged into one range.
    """
    # An occurrence's bucket depends on its batch, so a task retried after executor loss must
    # produce the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    occurrences = map_text_batches(
        sorted_texts,
        search.anchors if anchors else search.extensions,
        _OCCURRENCE_SCHEMA,
    )

    def mark_duplicates(batches: Batches) -> Batches:
        return search.marks(batches, anchors)

    marks = _group_by_bucket(occurrences).applyInArrow(mark_duplicates, _MARK_SCHEMA)
    max_gap = search.period if anchors else search.window
    return _group_by_bucket(marks).applyInArrow(
        lambda rows: _merge_marks_into_ranges(rows, max_gap), _RANGE_SCHEMA
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower position in the same one, and is
    evaluated on the input. Returns `doc_id`, `n_words`, `n_removed` and the remaining `text` for
    each document. Whitespace following a removed word is also removed.

    Anchors have `window - period + 1` words. A longer `period` hashes fewer anchors, but more of
    them match by chance; the result is the same. Windows are considered equal if they share a
    64-bit hash and a bucket chosen by a second hash, with a false positive rate below 1 in 10^12.

    Nothing is removed from null, empty or short texts. Rows without an id are dropped, rows are
    deduplicated by id, and other columns are ignored.
    """
    if not 1 <= period <= window:
        raise ValueError("period must lie between 1 and window.")
    texts = texts_by_id(docs)
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_buckets = max(
        shuffle_partitions(docs.sparkSession), total_bytes // TEXT_BYTES_PER_BUCKET
    )
    search = _SubstringSearch(window, period, difference_cover(period), n_buckets)

    # Both joins reuse the same shuffle of the texts.
    anchor_ranges = _find_repeated_ranges(texts, search, anchors=True)
    duplicate_ranges = _find_repeated_ranges(
        texts.join(anchor_ranges, "doc_id", "left"), search, anchors=False
    )
    return map_text_batches(
        texts.join(duplicate_ranges, "doc_id", "left"), search.remove, _RESULT_SCHEMA
    )
