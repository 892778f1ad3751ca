"""Weighted PageRank for a fixed number of iterations.

A node's score is its `inflow` from incoming edges plus a base score, an equal share of the mass
that was not propagated. Edges are partitioned by source once and cached, so each iteration
shuffles only partially aggregated inflows. Edges from *hubs*, sources with too many edges for one
task, are not repartitioned; the few scores they need are broadcast instead.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.joins import merge_counts, skew_aware_join
from editpulse.operators.skew import hot_key_condition
from editpulse.session import overridden, shuffle_partitions
from editpulse.storage.workspace import materialize

# Checkpoint interval for scores. Losing an executor recomputes at most this many iterations.
ITERATIONS_PER_WRITE = 5

# Cached partitions are not coalesced at runtime, so small graphs start with few partitions.
MIN_LINKS_PER_PARTITION = 100_000


def _iterate_scores(
    transitions: DataFrame, nodes: DataFrame, iterations: int
) -> DataFrame:
    """Run power iteration over edges that each send a `share` of `node`'s score to `target`."""
    is_hub = hot_key_condition(transitions, ["node"])
    regular_edges = (
        transitions if is_hub is None else transitions.filter(~is_hub)
    ).repartition("node")
    # With hubs, each iteration reads the previous one twice, which would keep doubling the plan.
    checkpoint_interval = ITERATIONS_PER_WRITE if is_hub is None else 1

    def propagate_scores(inflows: DataFrame, base_score: float) -> DataFrame:
        edges = regular_edges.join(inflows.hint("shuffle_hash"), "node", "left")
        if is_hub is not None:
            hub_inflows = F.broadcast(inflows.filter(is_hub))
            edges = edges.union(
                transitions.filter(is_hub).join(hub_inflows, "node", "left")
            )
        contribution = F.col("share") * (F.zeroifnull("inflow") + base_score)
        return edges.groupBy(F.col("target").alias("node")).agg(
            F.sum(contribution).alias("inflow")
        )

    num_nodes = max(nodes.count(), 1)
    inflows, base_score = (
        nodes.select("node", F.lit(0.0).alias("inflow")),
        1 / num_nodes,
    )
    cached = [regular_edges.persist()]
    try:
        for remaining in reversed(range(iterations)):
            inflows = propagate_scores(inflows, base_score)
            if remaining % checkpoint_interval:
                cached.append(inflows.persist())
            else:
                inflows = materialize(inflows, "inflows")
                while len(cached) > 1:
                    cached.pop().unpersist()
            base_score = (
                1 - (inflows.agg(F.sum("inflow")).first()[0] or 0)
            ) / num_nodes
    finally:
        for df in cached:
            df.unpersist()
    return nodes.join(inflows, "node", "left").withColumn(
        "score", F.zeroifnull("inflow") + base_score
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return `node`, `in_weight` and PageRank `score` for the edges (`source`, `target`, `weight`).

    Scores are initialized uniformly and sum to 1. Dangling nodes, which have no outgoing edges,
    distribute their score across all nodes.
    """
    spark = edges.sparkSession
    edges = materialize(edges.withColumnRenamed("source", "node"), "links")
    weights = merge_counts(
        ["node"],
        edges.select("node", F.col("weight").alias("out_weight")),
        edges.select(F.col("target").alias("node"), F.col("weight").alias("in_weight")),
    )
    nodes = materialize(weights, "nodes")
    share = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    transitions = skew_aware_join(edges, nodes, ["node"]).select(
        "node", "target", share
    )
    transitions = materialize(transitions, "transitions")

    target_partitions = math.ceil(edges.count() / MIN_LINKS_PER_PARTITION) or 1
    num_partitions = min(target_partitions, shuffle_partitions(spark))
    with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return _iterate_scores(transitions, nodes, iterations).select(
            "node", "in_weight", "score"
        )
