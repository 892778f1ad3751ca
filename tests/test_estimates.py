"""Check that sketches meet their error bounds, including on inputs too large for exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from editpulse import sql_checks
from editpulse.estimates import (
    distinct,
    heavy_pages,
    known_pages,
    lag_quantiles,
    page_counts,
)
from editpulse.streaming.active_editors import stream_approx_active_editors
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    at,
    data_files,
    collect_dicts,
    query_folder,
    collect_tuples,
)


@pytest.fixture(params=["awkward_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close(pairs):
    """Assert that 95% of (estimate, exact) pairs are within 5% or 2, and all within 20% or 5."""
    assert all(
        abs(estimate - exact) <= max(0.2 * exact, 5) for estimate, exact in pairs
    )
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
    within_tolerance = [
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(pairs) > 0


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def count_distinct_values(rows, field):
    return len({row[field] for row in rows} - {None, ""})


def page_of(row):
    return row["wiki"], row["title"]


def count_edits_by_page(rows):
    return Counter(page_of(row) for row in rows if all(page_of(row)))


def live_edits(data_dir):
    return collect_dicts(
        query_folder(data_dir, sql_checks.build_statement("stream_decode_records"))
    )


def make_distinct_page_edits(spark, start, end):
    """Create one edit per ID in [start, end), each with a unique page and user."""
    return spark.range(start, end).select(
        F.lit("en").alias("wiki"),
        F.concat(F.lit("A title of ordinary length, "), "id").alias("title"),
        F.col("id").cast("string").alias("user"),
    )


def test_distinct_title_and_editor_estimates_are_within_tolerance(spark, data):
    edits_by_wiki = group_rows(brute_force.read_edits(data), lambda row: row["wiki"])
    actual = collect_dicts(distinct.approx_distinct_per_wiki(spark, data))
    assert Counter({row["wiki"]: row["total_edits"] for row in actual}) == Counter(
        {wiki: len(rows) for wiki, rows in edits_by_wiki.items()}
    )
    assert_close(
        [
            (row["titles"], count_distinct_values(edits_by_wiki[row["wiki"]], "title"))
            for row in actual
        ]
    )
    assert_close(
        [
            (row["editors"], count_distinct_values(edits_by_wiki[row["wiki"]], "user"))
            for row in actual
        ]
    )


def test_high_cardinality_sketches_stay_accurate_and_ignore_duplicates(spark):
    edits_df = make_distinct_page_edits(spark, 0, 200_000)
    (baseline,) = collect_tuples(
        distinct.estimate_distinct_per_wiki(edits_df), "titles", "editors"
    )
    duplicated_df = edits_df.union(
        make_distinct_page_edits(spark, 0, 50_000)
    ).repartition(5)
    assert collect_tuples(
        distinct.estimate_distinct_per_wiki(duplicated_df), "titles", "editors"
    ) == [baseline]
    assert_close([(estimate, 200_000) for estimate in baseline])


def test_rolling_editor_estimates_count_distinct_users(spark, data):
    valid_edits = [
        row for row in brute_force.read_edits(data) if row["wiki"] and row["user"]
    ]
    daily_edits = group_rows(
        valid_edits, lambda row: (row["wiki"], row["arrived_at"].date())
    )
    actual = collect_dicts(distinct.approx_rolling_editors(spark, data))
    assert sorted((row["wiki"], row["arrival_date"]) for row in actual) == sorted(
        daily_edits
    )

    pairs = []
    for row in actual:
        trailing_week = [
            daily_edits.get((row["wiki"], row["arrival_date"] - timedelta(n)), [])
            for n in range(7)
        ]
        assert row["active_days"] == sum(map(bool, trailing_week))
        pairs.append(
            (row["day_editors"], count_distinct_values(trailing_week[0], "user"))
        )
        pairs.append(
            (row["week_editors"], count_distinct_values(sum(trailing_week, []), "user"))
        )
    assert_close(pairs)


def test_windowed_editor_and_title_estimates_are_within_tolerance(spark, data):
    edits_by_window = defaultdict(list)
    for row in filter(brute_force.is_timed, live_edits(data)):
        for start in brute_force.window_starts(row["timestamp"]):
            edits_by_window[at(start - BASE_TIMESTAMP), row["wiki"]].append(row)
    actual = collect_dicts(stream_approx_active_editors(spark, data))
    assert len(actual) == len(edits_by_window)

    pairs = []
    for row in actual:
        edits = edits_by_window[row["window_start"], row["wiki"]]
        assert row["edit_count"] == len(edits)
        pairs.append((row["editors"], count_distinct_values(edits, "user")))
        pairs.append((row["titles"], count_distinct_values(edits, "title")))
    assert_close(pairs)


def assert_heavy_hitters_within_tolerance(actual, exact_counts):
    total = exact_counts.total()
    rows_by_page = {page_of(row): row for row in actual}
    assert len(rows_by_page) == len(actual)
    assert {
        page for page, count in exact_counts.items() if count > total / 1000
    } <= rows_by_page.keys()
    for page, row in rows_by_page.items():
        assert exact_counts[page] >= total / 2000
        assert abs(row["estimated_edits"] - exact_counts[page]) <= total / 2000
        assert row["all_edits"] == total


def test_heavy_hitter_pages_are_within_tolerance(spark, data):
    actual = collect_dicts(heavy_pages.approx_heavy_titles(spark, data))
    assert_heavy_hitters_within_tolerance(
        actual, count_edits_by_page(brute_force.read_edits(data))
    )


def test_heavy_hitters_with_more_pages_than_counters(spark):
    # Page n has 2n + 1 edits, so the counts span both thresholds.
    skewed_df = spark.range(90_000).select(
        F.lit("1:x").alias("wiki"), F.floor(F.sqrt("id")).cast("string").alias("title")
    )
    edits_df = (
        make_distinct_page_edits(spark, 0, 300_000)
        .drop("user")
        .union(skewed_df)
        .repartition(3)
    )
    assert_heavy_hitters_within_tolerance(
        collect_dicts(heavy_pages.find_heavy_hitter_pages(edits_df)),
        count_edits_by_page(collect_dicts(edits_df)),
    )


def assert_quantiles_within_tolerance(row, lags):
    lags, record_count = sorted(lags), len(lags)
    assert (row["records"], row["max_lag_ms"]) == (record_count, lags[-1])
    for name, q in lag_quantiles.QUANTILES.items():
        min_rank = max(math.floor((q - 0.002) * record_count), 1)
        max_rank = min(math.ceil((q + 0.002) * record_count) + 1, record_count)
        assert lags[min_rank - 1] <= row[name] <= lags[max_rank - 1]


def test_lag_quantiles_are_within_tolerance(spark, data):
    timestamped_edits = filter(brute_force.is_timed, brute_force.read_edits(data))
    edits_by_wiki = group_rows(timestamped_edits, lambda row: row["wiki"])
    actual = collect_dicts(lag_quantiles.approx_arrival_lag_quantiles(spark, data))
    assert len(actual) == len(edits_by_wiki)
    for row in actual:
        lags = [
            e["arrived_at"] - at(e["timestamp"] - BASE_TIMESTAMP)
            for e in edits_by_wiki[row["wiki"]]
        ]
        assert_quantiles_within_tolerance(
            row, [lag // timedelta(milliseconds=1) for lag in lags]
        )


def test_lag_quantiles_are_within_tolerance_for_large_wiki(spark):
    lag = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    edits_df = spark.range(200_000).select(
        F.lit("en").alias("wiki"),
        F.lit(BASE_TIMESTAMP).cast("bigint").alias("timestamp"),
        F.timestamp_millis(lag + BASE_TIMESTAMP * 1000).alias("arrived_at"),
        lag.alias("lag"),
    )
    (row,) = collect_dicts(lag_quantiles.lag_quantiles(edits_df))
    assert_quantiles_within_tolerance(row, edits_df.toArrow()["lag"].to_pylist())


def test_history_lookup_never_undercounts(spark, data):
    exact_counts = count_edits_by_page(brute_force.read_edits(data))
    actual = collect_dicts(page_counts.approx_title_history_lookup(spark, data))
    assert {page_of(row): row["live_edits"] for row in actual} == count_edits_by_page(
        live_edits(data)
    )
    overcounts = [
        row["history_estimate"] - exact_counts[page_of(row)] for row in actual
    ]
    assert min(overcounts) >= 0
    assert sum(
        error <= math.ceil(exact_counts.total() / 100_000) for error in overcounts
    ) >= 0.99 * len(actual)


def test_history_lookup_when_page_count_exceeds_sketch_width(spark, tmp_path):
    page_counts.store_page_counts(
        make_distinct_page_edits(spark, 0, 800_000), str(tmp_path)
    )
    assert (
        spark.read.parquet(str(tmp_path)).count()
        <= page_counts.DEPTH * page_counts.WIDTH
    )
    result_df = page_counts.with_history_estimate(
        make_distinct_page_edits(spark, 0, 5_000), str(tmp_path)
    )
    estimates = result_df.toArrow()["history_estimate"].to_pylist()
    assert min(estimates) >= 1
    assert sum(estimate <= 1 + 8 for estimate in estimates) >= 0.99 * 5_000


def test_unseen_pages_are_absent_from_history(spark, data):
    live_counts = count_edits_by_page(live_edits(data))
    new_pages = (
        live_counts.keys() - count_edits_by_page(brute_force.read_edits(data)).keys()
    )
    actual = collect_dicts(known_pages.approx_never_seen_titles(spark, data))
    assert set(map(page_of, actual)) <= new_pages
    assert (
        len(new_pages) - max(0.02 * len(new_pages), 5) <= len(actual) <= len(new_pages)
    )
    assert all(row["live_edits"] == live_counts[page_of(row)] for row in actual)


def test_known_pages_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    table = known_pages.known_pages_table(spark, str(tmp_path))
    known_pages.store_known_pages(make_distinct_page_edits(spark, 0, 100_000), table)
    assert sum(file.stat().st_size for file in data_files(tmp_path)) < 6 * 100_000
    assert known_pages.filter_unseen_pages(
        make_distinct_page_edits(spark, 0, 100_000), table
    ).isEmpty()
    assert (
        known_pages.filter_unseen_pages(
            make_distinct_page_edits(spark, 100_000, 150_000), table
        ).count()
        > 49_500
    )
