"""Find the core of an oversized bucket in linear time, to skip pairwise comparisons within it.

Jaccard distance is a metric, so sets within half the maximum distance of a common centre are all
pairwise similar and form a *clique*. A bucket's centre is the set of shingles found in a majority
of a small sample of its members. For copies of one template, this is the template itself.

When link counts are not needed, a core can be much looser. A *cluster* is any group of sets already
connected by verified links, since additional links among them would not change any class.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from editpulse.llm.batches import count_per_segment
from editpulse.llm.corpus import with_texts
from editpulse.llm.shingles import (
    find_component_roots,
    shingle_sets,
    jaccard_similarities,
)
from editpulse.operators.components import connected_components
from editpulse.operators.ranking import top_n_per_group
from editpulse.storage.workspace import materialize

# Members sampled per bucket and replicated to each block. A poor sample costs time, never recall.
VOTERS = 9

CLIQUE_SCHEMA = "doc_id bigint, clique bigint"


def _assign_cliques_by_centre(
    block: pa.Table, width: int, threshold: float
) -> pa.Table:
    hashes, offsets = shingle_sets(block["text"].combine_chunks(), width)
    sizes = np.diff(offsets)
    is_sample = block["votes"].to_numpy()
    sample_shingles, support = np.unique(
        hashes[np.repeat(is_sample, sizes)], return_counts=True
    )
    centre = sample_shingles[2 * support > is_sample.sum()]

    overlap = count_per_segment(np.isin(hashes, centre), offsets)
    is_near_centre = (
        overlap / (sizes + len(centre) - overlap) > (1 + threshold) / 2 + 1e-9
    )
    # Hash the centre so that all buckets for the same template get the same clique id.
    clique_ids = np.full(len(block), xxhash.xxh3_64_intdigest(centre), np.uint64).view(
        np.int64
    )
    return pa.table({"doc_id": block["doc_id"], "clique": clique_ids}).filter(
        is_near_centre & ~is_sample
    )


def _find_block_edges(block: pa.Table, width: int, threshold: float) -> pa.Table:
    ids = block["doc_id"].to_numpy()
    indices = np.arange(len(block))
    adjacency = (
        jaccard_similarities(block["text"].combine_chunks(), width, indices, indices)
        >= threshold
    )
    roots = ids[find_component_roots(adjacency)]
    return pa.table({"a": ids, "b": roots}).filter(ids != roots)


def _group_into_blocks(oversized_buckets: DataFrame, texts: DataFrame) -> GroupedData:
    """Assign each text to a block of its largest bucket, adding the bucket's sample to every block.

    `oversized_buckets` has one row per `doc_id` and `bucket`, with the bucket's `size` and number
    of `blocks`.
    """
    primary_blocks = top_n_per_group(
        oversized_buckets, ["doc_id"], 1, [F.desc("size"), "bucket"]
    ).withColumns(
        {"block": F.pmod(F.xxhash64("doc_id"), F.col("blocks")), "votes": F.lit(False)}
    )
    samples = top_n_per_group(
        oversized_buckets, ["bucket"], VOTERS, [F.xxhash64("doc_id")]
    ).withColumns(
        {
            "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
            "votes": F.lit(True),
        }
    )
    assignments = materialize(
        primary_blocks.union(samples).select("doc_id", "bucket", "block", "votes"),
        "seats",
    )
    return with_texts(assignments, texts).groupBy("bucket", "block")


def find_cliques(
    oversized_buckets: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the `clique` of each `doc_id` that is close to the centre of its largest bucket."""
    blocks = _group_into_blocks(oversized_buckets, texts)
    return blocks.applyInArrow(
        lambda block: _assign_cliques_by_centre(block, width, threshold), CLIQUE_SCHEMA
    )


def find_clusters(
    oversized_buckets: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the cluster id, as `clique`, of each `doc_id` that has a link within its own block.

    The replicated sample connects a bucket's blocks, so no cross-block comparison is needed.
    """
    edges = _group_into_blocks(oversized_buckets, texts).applyInArrow(
        lambda block: _find_block_edges(block, width, threshold), "a bigint, b bigint"
    )
    return connected_components(materialize(edges, "block-links")).toDF(
        "doc_id", "clique"
    )
