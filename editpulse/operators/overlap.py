"""Exact top-k search for the groups that share the most members with each group.

Generating all group pairs for a very frequent member is quadratic in the number of groups. The
*wide* members, those in the most groups, are therefore encoded in a bitmask per group instead.
The number of wide members two groups share is the popcount of the AND of their masks.

Partners that share only wide members need a separate search. Groups with identical masks tie, and
ties are broken by name, so only the first few groups per mask are candidates. Candidates are split
into blocks by popcount. Comparing each block with itself gives a lower bound on the overlap a
partner needs. Two different blocks are compared only if they could reach that bound, and then
only once, keeping the top matches for each mask.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.operators.ranking import with_row_number, top_n, top_n_per_group
from editpulse.session import shuffle_partitions
from editpulse.storage.workspace import materialize

# Wide members belong to more groups than this. The mask holds the most frequent of them.
MAX_NARROW_GROUPS = 64
MASK_BITS = 2048

# Salting spreads the comparisons for one narrow member over up to this many tasks.
SALTS = 32

# Comparing two blocks of this many masks takes tens of megabytes.
BLOCK_SIZE = 1024


def _count_shared_bits(mask: Column | str, other: Column | str) -> Column:
    popcounts = F.zip_with(mask, other, lambda a, b: F.bit_count(a.bitwiseAND(b)))
    return F.aggregate(popcounts, F.lit(0), lambda acc, x: acc + x)


def _repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Pin the partition count so Spark does not coalesce small partitions before a fan-out."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def _count_shared_members(memberships: DataFrame) -> DataFrame:
    """Return partial `shared` counts that sum to the overlap of each (`group`, `other`) pair."""
    group_lists = memberships.groupBy("member").agg(
        F.sort_array(F.collect_list("group")).alias("groups")
    )
    list_counts = group_lists.filter(F.size("groups") > 1).groupBy("groups").count()
    num_salts = F.least(F.ceil(F.size("groups") / MAX_NARROW_GROUPS), F.lit(SALTS))
    salted = list_counts.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        _repartition_for_fanout(salted, "groups", "salt")
        .withColumn("group", F.explode("groups"))
        .filter(F.pmod(F.hash("group"), num_salts) == F.col("salt"))
        .select(
            "group", F.explode("groups").alias("other"), F.col("count").alias("shared")
        )
    )


def _top_partners_per_tile(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` partners per mask in each tile, a pair of blocks `low` and `high`."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def select_top_k(
        overlap: np.ndarray, sources: pa.Table, targets: pa.Table
    ) -> pa.Table:
        count = min(k, len(targets))
        sort_keys = np.arange(len(targets)) - overlap * len(targets)
        col_idx = np.argpartition(sort_keys, count - 1, axis=1)[:, :count].ravel()
        row_idx = np.repeat(np.arange(len(sources)), count)
        pairs = {
            "group": sources["group"].take(row_idx),
            "other": targets["group"].take(col_idx),
        }
        is_eligible = sources["leads"].to_numpy()[row_idx] & (
            overlap[row_idx, col_idx] > 0
        )
        return pa.table(pairs | {"shared": overlap[row_idx, col_idx]}).filter(
            is_eligible
        )

    def compare_blocks(block_ids: tuple, tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.field("block") == n).sort_by("group") for n in block_ids
        )
        words = (
            np.stack(side["mask"].to_numpy()).view(np.uint64).T
            for side in (left, right)
        )
        overlap = np.zeros((len(left), len(right)), np.int64)
        for left_words, right_words in zip(*words):
            overlap += np.bitwise_count(left_words[:, None] & right_words)
        if block_ids[0] == block_ids[1]:
            return select_top_k(overlap, left, right)
        return pa.concat_tables(
            [select_top_k(overlap, left, right), select_top_k(overlap.T, right, left)]
        )

    tiles = _repartition_for_fanout(candidates, "low", "high").groupBy("low", "high")
    return tiles.applyInArrow(
        compare_blocks, "group string, other string, shared bigint"
    )


def _wide_candidate_pairs(groups: DataFrame, size: int, words: int) -> DataFrame:
    """Return candidate (`group`, `other`) pairs covering all top partners by wide members alone."""
    # Keep one extra partner because a group may match itself.
    k, block = size + 1, F.col("block")
    masked = groups.withColumn("bits", _count_shared_bits("mask", "mask")).filter(
        F.col("bits") > 0
    )
    top_per_mask = top_n_per_group(masked, ["mask"], k, ["group"])
    top_per_mask = top_per_mask.select(
        "group", "mask", "bits", (F.col("rank") == 1).alias("leads")
    )
    ranked = with_row_number(top_per_mask, [F.desc("bits"), "mask", "group"])
    candidates = ranked.withColumn("block", F.floor((F.col("rank") - 1) / BLOCK_SIZE))
    candidates = materialize(candidates, "contenders")
    seed_pairs = _top_partners_per_tile(
        candidates.withColumns({"low": block, "high": block}), k
    )
    seed_pairs = materialize(seed_pairs, "seeds")

    kth_overlap = F.when(F.count("*") == k, F.min("shared")).alias("needed")
    lower_bounds = candidates.join(
        seed_pairs.groupBy("group").agg(kth_overlap), "group", "left"
    )
    block_stats = F.struct(
        F.max("bits").alias("bits"),
        F.array(*[F.bit_or(F.get("mask", word)) for word in range(words)]).alias(
            "mask"
        ),
        F.min(F.when(F.col("leads"), F.coalesce("needed", F.lit(1)))).alias("needed"),
    )
    blocks = lower_bounds.groupBy("block").agg(block_stats)
    upper_bound = F.least("a.bits", "b.bits", _count_shared_bits("a.mask", "b.mask"))
    tiles = (
        blocks.toDF("high", "b")
        .filter(F.col("high") > 0)
        .withColumn("low", F.explode(F.sequence(F.lit(0), F.col("high") - 1)))
        .join(blocks.toDF("low", "a"), "low")
        .filter(upper_bound >= F.least("a.needed", "b.needed"))
        .select("low", "high", F.explode(F.array("low", "high")).alias("block"))
    )
    pairs = seed_pairs.union(_top_partners_per_tile(candidates.join(tiles, "block"), k))
    top_pairs = top_n_per_group(pairs, ["group"], k, [F.desc("shared"), "other"])
    partners_by_mask = top_pairs.join(candidates, "group").select("mask", "other")
    return masked.join(partners_by_mask, "mask").select("group", "other")


def find_most_similar_groups(
    memberships: DataFrame,
    size: int,
    max_narrow: int = MAX_NARROW_GROUPS,
    max_wide: int = MASK_BITS,
) -> DataFrame:
    """Return up to `size` partners per group: `group`, `rank`, `other`, `shared` and `jaccard`.

    `shared` counts the members in common. `memberships` holds non-null `group` and `member` names
    and may contain duplicates. `max_narrow` and `max_wide` only divide the members between two
    exact algorithms and do not affect the result.
    """
    memberships = materialize(
        memberships.select("group", "member").distinct(), "memberships"
    )
    frequent_members = (
        memberships.groupBy("member").count().filter(F.col("count") > max_narrow)
    )
    wide_members = materialize(
        top_n(frequent_members, max_wide, [F.desc("count"), "member"]), "wide-members"
    )
    words = math.ceil(wide_members.count() / 64)
    bit_index = F.col("rank") - 1
    flag = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    mask = [
        F.bit_or(F.when(F.floor(bit_index / 64) == n, flag).otherwise(0))
        for n in range(words or 1)
    ]
    flagged = memberships.join(
        F.broadcast(wide_members.drop("count")), "member", "left"
    )
    groups = flagged.groupBy("group").agg(
        F.count("*").alias("members"), F.array(*mask).alias("mask")
    )
    groups = materialize(groups, "groups")

    pairs = _count_shared_members(flagged.filter(bit_index.isNull()))
    if words:
        pairs = pairs.union(
            _wide_candidate_pairs(groups, size, words).withColumn("shared", F.lit(0))
        )
    pairs = (
        pairs.filter(F.col("group") != F.col("other"))
        .groupBy("group", "other")
        .agg(F.sum("shared").alias("shared"))
        .join(groups, "group")
        .join(groups.toDF("other", "other_members", "other_mask"), "other")
    )
    overlap = F.col("shared") + (
        _count_shared_bits("mask", "other_mask") if words else 0
    )
    partners = top_n_per_group(
        pairs.withColumn("shared", overlap),
        ["group"],
        size,
        [F.desc("shared"), "other"],
    )
    jaccard = F.col("shared") / (
        F.col("members") + F.col("other_members") - F.col("shared")
    )
    return partners.select("group", "rank", "other", "shared", jaccard.alias("jaccard"))
