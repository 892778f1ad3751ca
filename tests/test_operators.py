"""Compare the reusable operators with brute-force implementations on skewed inputs."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from editpulse.operators import (
    joins,
    ordering,
    overlap,
    pagerank,
    ranking,
    skew,
    sliding,
)
from editpulse.operators.chains import resolve_chains
from editpulse.operators.components import connected_components
from editpulse.operators.numbering import collision_free_hash
from editpulse.operators.overlap import find_most_similar_groups
from editpulse.session import overridden
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    collect_dicts,
    sort_nulls_first,
    physical_plan,
    df_from_tuples,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE partition coalescing so that small inputs exercise cross-partition logic."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def chance():
    return random.Random(3)


def generate_skewed_key(rng):
    return "hot" if rng.random() < 0.6 else f"key-{rng.randrange(30)}"


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("in_ranges", [False, True])
def test_hot_key_transform_applies_only_to_hot_keys(spark, hot_key, in_ranges):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 100 + 1)

    def make_transform(label):
        return lambda df: df.groupBy("key").count().withColumn("plan", F.lit(label))

    skewed_df = spark.range(60_000).select(key.alias("key"))
    counts = skew.transform_by_key(
        skewed_df, ["key"], make_transform("ordinary"), make_transform("hot"), in_ranges
    )
    unskewed_counts = [(number, 400, "ordinary") for number in range(1, 101)]
    assert collect_tuples(counts) == [(hot_key, 20_000, "hot"), *unskewed_counts]


def test_no_hot_keys_in_uniform_small_or_empty_input(spark):
    dfs = [spark.range(60_000), spark.range(100).selectExpr("0 AS id"), spark.range(0)]
    assert all(skew.hot_key_condition(df, ["id"]) is None for df in dfs)


def test_keys_get_unique_ids_despite_hash_collisions(spark):
    keys = df_from_tuples(
        spark, "wiki string, title string", [("en", str(n)) for n in range(500)]
    )
    assert keys.select(collision_free_hash(keys, bits=13)).distinct().count() == 500


def test_hot_key_is_split_across_range_slices(spark, chance):
    df = df_from_tuples(
        spark,
        "key string, n int",
        [(generate_skewed_key(chance), n) for n in range(800)],
    )
    slice_sizes = (
        ordering.with_range_slices(df, ["key", "n"]).groupBy(ordering.SLICE).count()
    )
    assert max(collect_tuples(slice_sizes, "count")) < (200,)


def test_previous_and_next_rows_are_found_across_slices(spark, as_if_large, chance):
    rows = [(generate_skewed_key(chance), n) for n in range(400)]
    df_with_duplicates = df_from_tuples(spark, "key string, n int", rows + rows[:50])
    neighbours_df = ordering.with_neighbours(df_with_duplicates, ["key"], ["n"])

    expected = []
    for key, group in itertools.groupby(sorted(rows), lambda row: row[0]):
        numbers = [None, *(n for _, n in group), None]
        expected += [
            (key, *triple) for triple in zip(numbers, numbers[1:], numbers[2:])
        ]
    result_df = neighbours_df.select("key", "previous.n", "n", "next.n").toDF(
        "key", "before", "n", "after"
    )
    assert collect_tuples(result_df) == sort_nulls_first(expected)


def test_preceding_aggregates_accumulate_across_slices(spark, chance):
    rows = [
        (generate_skewed_key(chance), n, chance.choice([None, 1, 5, -2]))
        for n in range(300)
    ]
    sliced_df = ordering.with_range_slices(
        df_from_tuples(spark, "key string, n int, v int", rows), ["key", "n"]
    )
    aggregates = {
        "total": ordering.sum_aggregate("v"),
        "least": ordering.min_aggregate("v"),
        "greatest": ordering.max_aggregate("v"),
    }

    expected = []
    for key, n, _ in rows:
        preceding = [v for k, m, v in rows if k == key and m < n and v is not None]
        expected.append(
            (
                n,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    assert (
        collect_tuples(
            ordering.with_preceding_aggregates(sliced_df, ["key"], ["n"], **aggregates),
            "n",
            *aggregates,
        )
        == expected
    )


def test_equal_counts_share_a_rank(spark):
    counts = df_from_tuples(
        spark, "name string, n bigint", zip("abcde", [5, 9, 5, 1, 9])
    )
    ranked_df = ranking.with_rank(counts, "n")
    assert collect_tuples(ranked_df, "name", "rank") == list(
        zip("abcde", [3, 1, 3, 5, 1])
    )


def test_row_numbers_are_consecutive_across_partitions(spark, chance):
    values = chance.sample(range(10_000), 500)
    ranked_df = ranking.with_row_number(
        df_from_tuples(spark, "v int", zip(values)), [F.desc("v")]
    )
    assert collect_tuples(ranked_df, "rank", "v") == list(
        enumerate(sorted(values, reverse=True), 1)
    )


@pytest.mark.parametrize("at_least", [1, 9])
def test_sliding_counts_span_hour_and_day_boundaries(spark, chance, at_least):
    keys = chance.choices(["a", "", None], k=300) + ["rare"]
    rows = [(key, BASE_TIMESTAMP + chance.randint(-4000, 400)) for key in keys]
    edits = df_from_tuples(spark, "key string, timestamp bigint", rows)
    counts = Counter(
        (key, start) for key, t in rows for start in brute_force.window_starts(t)
    )
    expected = [(*key, count) for key, count in counts.items() if count >= at_least]
    assert collect_tuples(
        sliding.sliding_counts(edits, ["key"], at_least)
    ) == sort_nulls_first(expected)


def test_trailing_counts_span_midnight(spark, chance):
    edits_by_second = {
        BASE_TIMESTAMP + offset: chance.randint(1, 4) for offset in range(-601, 601)
    }
    rows = [("a", second, edits) for second, edits in edits_by_second.items()]
    counts = sliding.trailing_counts(
        df_from_tuples(spark, "key string, timestamp bigint, edits bigint", rows),
        ["key"],
    )
    assert collect_tuples(counts, "timestamp", "recent_edits") == [
        (t, sum(edits for s, edits in edits_by_second.items() if t - 300 < s <= t))
        for t in edits_by_second
    ]


def test_skew_aware_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id + 1 AS value")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.skew_aware_join(skewed_df, lookup_df, ["key"], "left")
        result = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert collect_tuples(result, *joined_df.columns) == collect_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(collect_tuples(result, "task")).values()) < 6_000


def test_prefilter_broadcasts_only_within_limit(spark):
    df, keys_df = spark.range(100), spark.range(10)
    assert joins.prefilter(df, keys_df, ["id"], limit=10).count() == 10
    over_limit_df = joins.prefilter(
        df, spark.range(joins.MAX_KEYS_PER_WORD + 1), ["id"], limit=1
    )
    assert over_limit_df.count() == 100
    assert "Broadcast" not in physical_plan(over_limit_df)


def test_prefilter_with_many_keys_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = joins.prefilter(
        spark.range(50_000), spark.range(4_000), ["id"], limit=1_000
    )
    assert (
        filtered_df.filter("id < 4000").count() == 4_000 <= filtered_df.count() < 5_000
    )


@pytest.mark.parametrize("limit, most_concerned", [(400, 400), (100, 500), (1, 5_000)])
def test_split_by_membership_assigns_each_row_once_without_shuffle(
    spark, limit, most_concerned
):
    key, df = F.xxhash64("id"), spark.range(5_000)
    candidates_df, unmatched_df = joins.split_by_membership(
        df, key, df.filter("id < 400").select(key), limit
    )
    assert (
        candidates_df.filter("id < 400").count()
        == 400
        <= candidates_df.count()
        <= most_concerned
    )
    assert collect_tuples(candidates_df.union(unmatched_df)) == collect_tuples(df)
    assert "SortMergeJoin" not in physical_plan(unmatched_df)


def test_merge_counts_matches_null_keys(spark):
    left_df = df_from_tuples(spark, "key string, a bigint", [(None, 1), ("", 2)])
    right_df = df_from_tuples(spark, "key string, b bigint", [(None, 3), ("x", 4)])
    merged_df = joins.merge_counts(["key"], left_df, right_df)
    assert collect_tuples(merged_df) == [(None, 1, 3), ("", 2, 0), ("x", 0, 4)]


def test_chains_of_any_length_resolve_to_terminal_node(spark):
    edges = [(n, n + 1, "on the way") for n in range(40)] + [(40, None, "end")]
    edges += [(100, 38, "joins"), (200, None, "alone")]
    resolved_df = resolve_chains(
        df_from_tuples(spark, "node int, next int, value string", edges)
    )
    expected = [(n, "end", 41 - n) for n in range(41)] + [
        (100, "end", 4),
        (200, "alone", 1),
    ]
    assert collect_tuples(resolved_df, "node", "value", "hops") == expected


@pytest.mark.parametrize("block_size", [60, 100_000])
def test_connected_components_of_path_star_and_random_graphs(spark, chance, block_size):
    nodes = [chance.randrange(-(2**63), 2**63) for _ in range(900)]
    edges = list(itertools.pairwise(nodes[:300]))
    edges += [(nodes[300], node) for node in nodes[301:600]]
    edges += [tuple(chance.sample(nodes[600:], 2)) for _ in range(170)]
    edges += chance.sample(edges, 50)
    chance.shuffle(edges)

    labels = connected_components(
        df_from_tuples(spark, "a bigint, b bigint", edges), block_size
    )
    expected = [
        (node, min(component))
        for component in brute_force.components(edges)
        for node in component
    ]
    assert collect_tuples(labels) == sorted(expected)


@pytest.mark.parametrize("has_hubs", [False, True])
def test_page_rank_matches_reference_implementation(
    spark, chance, request, monkeypatch, has_hubs
):
    monkeypatch.setattr(pagerank, "MIN_LINKS_PER_PARTITION", 30)
    if has_hubs:
        request.getfixturevalue("as_if_large")
    sources = [0] * 75 + chance.choices(range(25), k=75)
    weights = Counter((source, chance.randrange(1, 40)) for source in sources)
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = df_from_tuples(spark, "source bigint, target bigint, weight bigint", rows)
    scores = {
        row["node"]: row["score"] for row in collect_dicts(pagerank.page_rank(edges, 7))
    }
    assert scores == pytest.approx(brute_force.page_rank(weights, 7), rel=1e-10)


@pytest.mark.parametrize(
    "limits", [(1, 63), (4, 63), (64, 63), (1, 1), (1, 5), (0, 200), (999, 1)]
)
def test_most_similar_groups_are_exact_for_any_member_split(
    spark, monkeypatch, chance, limits
):
    monkeypatch.setattr(overlap, "BLOCK_SIZE", 7)
    members = {f"g{group:02}": {"everywhere"} for group in range(30)}
    for member in range(90):
        for group in chance.sample(sorted(members), chance.choice([1, 1, 2, 3, 12])):
            members[group].add(f"m{member}")
    members["apart"] = {"hermit"}
    members |= {f"tiny{group}": {"everywhere", "in many"} for group in range(70)}
    rows = [(group, member) for group in members for member in members[group]] * 2

    expected = []
    for group, group_members in members.items():
        overlaps = [
            (-len(group_members & members[other]), other)
            for other in members
            if other != group
        ]
        for rank, (neg_count, other) in enumerate(
            sorted(pair for pair in overlaps if pair[0])[:3], 1
        ):
            expected.append(
                (
                    group,
                    rank,
                    other,
                    -neg_count,
                    -neg_count / len(group_members | members[other]),
                )
            )
    result_df = find_most_similar_groups(
        df_from_tuples(spark, "group string, member string", rows), 3, *limits
    )
    assert collect_tuples(result_df) == sorted(expected)
