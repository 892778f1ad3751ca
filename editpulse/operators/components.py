"""Connected components by iterative local contraction.

Each task contracts its edges into star graphs rooted at their minimum node. A node seen by
several tasks can have several roots. The edges between those roots form a smaller graph with the
same components, which is contracted in turn until no edges remain.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.storage.workspace import materialize

# Contracting this many edges takes a few hundred megabytes of task memory.
LINKS_PER_BLOCK = 2_000_000

Batches = Iterator[pa.RecordBatch]


def _block_contraction(block_size: int) -> Callable[[Batches], Batches]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(block)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def contract_partition(batches: Batches) -> Batches:
        block, num_rows = [], 0
        for batch in batches:
            if num_rows and num_rows + batch.num_rows > block_size:
                yield contract_block(block)
                block, num_rows = [], 0
            block.append(batch)
            num_rows += batch.num_rows
        if num_rows:
            yield contract_block(block)

    return contract_partition


def connected_components(
    edges: DataFrame, block_size: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the minimum ID in its `component`.

    Node IDs are 64-bit integers. If they are randomly distributed, as hashes are, the graph
    shrinks geometrically regardless of its diameter. No task holds more than `block_size` edges
    at a time.
    """
    contract_partition = _block_contraction(block_size)
    levels = []
    while True:
        # Sort so a retried task builds the same blocks; its output may already have been consumed.
        sorted_edges = edges.select("a", "b").sortWithinPartitions("a", "b")
        stars = sorted_edges.mapInArrow(contract_partition, "node bigint, root bigint")
        # A node has at most one root per block, regardless of its degree.
        roots = stars.groupBy("node").agg(
            F.array_sort(F.collect_set("root")).alias("roots")
        )
        level = materialize(
            roots.withColumn("component", F.get("roots", 0)), "contraction"
        )
        levels.append(level.select("node", "component"))

        num_remaining = level.agg(F.sum(F.size("roots") - 1)).first()[0]
        if not num_remaining:
            break
        root_edges = level.select(
            F.explode("roots").alias("a"), F.col("component").alias("b")
        )
        # Range partitioning co-locates a typical node's edges but splits those of a hub.
        edges = root_edges.filter(F.col("a") != F.col("b")).distinct()
        edges = edges.repartitionByRange(
            math.ceil(num_remaining / block_size), "a", "b"
        )

    labels = levels.pop()
    for level in reversed(levels):
        relabelled = level.join(labels.toDF("component", "merged"), "component", "left")
        labels = relabelled.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels
