"""Resolve pointer chains to their terminal values using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.storage.workspace import materialize


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Return each `node` with its chain's terminal `value` and the number of `hops` to reach it.

    `pointers` has columns `node`, `value` and `next`, which is null at the end of a chain. Chains
    may merge but must not contain cycles. Each iteration doubles the distance a pointer covers,
    so a chain of a million nodes takes twenty iterations.
    """
    chains = materialize(
        pointers.select("node", "next", "value", F.lit(1).alias("hops")), "chains"
    )
    while not (unresolved := chains.filter(F.col("next").isNotNull())).isEmpty():
        successors = chains.toDF("next", "beyond", "value_there", "further")
        hops = F.col("hops") + F.col("further")
        advanced = unresolved.join(successors, "next").select(
            "node", "beyond", "value_there", hops
        )
        resolved = chains.filter(F.col("next").isNull())
        chains = materialize(
            resolved.union(advanced).hint("rebalance", "node"), "chains"
        )
    return chains.drop("next")
