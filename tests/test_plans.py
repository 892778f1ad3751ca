"""Physical plan properties that determine whether a job scales to a large edit history."""

import re

import pytest

from editpulse.analytics.frequency import edit_frequency
from editpulse.plans.deduplication import distinct_events
from editpulse.reports import REPORTS
from editpulse.session import overridden
from editpulse.sources.payloads import decode_with_event_time
from editpulse.sources.tables import EDITS, STREAM_RECORDS
from tests.support import physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range|shuffle)partition", plan))


def get_scanned_columns(plan: str) -> set[str]:
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    return set(re.findall(r"(\w+):", schemas))


@pytest.fixture
def plan_of(spark, small_data):
    return lambda name: physical_plan(REPORTS[name](spark, small_data))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("serving_merged_top", {"wiki", "file_path", "edit_count"}),
        ("title_burst_episodes", {"wiki", "title", "timestamp"}),
        ("editor_retention_cohorts", {"user", "bot", "timestamp"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == columns


@pytest.mark.parametrize(
    "name",
    ["back_and_forth_edits", "title_decayed_heat", "title_velocity_at_each_edit"],
)
def test_page_reports_shuffle_once_without_skew(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


@pytest.mark.parametrize("job", [distinct_events, edit_frequency])
def test_jobs_shuffle_once_without_skew(spark, small_data, job):
    assert count_shuffles(physical_plan(job(EDITS.read(spark, small_data)))) == 1


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("serving_merged_top", 1),
        ("dashboard_panels", 1),
        ("dashboard_headline_figures", 1),
        ("speed_top_complete_window", 2),
    ],
)
def test_epoch_scans_push_down_epoch_or_window_filter(spark, plan_of, name, scans):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = set(
            re.findall(r"speed_epochs.parquet.*PushedFilters: (.*)", plan_of(name))
        )
    assert len(pushed_filters) == scans
    for filters in pushed_filters:
        assert re.search(
            r"StringContains\(file_path,epoch-|EqualTo\(window_end", filters
        )


def test_top_n_limit_is_applied_per_partition_before_merging(plan_of):
    assert "TakeOrderedAndProject" in plan_of("serving_merged_top")
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("trending_titles_every_window")
    )


def test_payload_is_parsed_once_with_multiple_filters(spark, small_data):
    edits = decode_with_event_time(
        STREAM_RECORDS.read(spark, small_data), "wiki", "bot"
    )
    plan = physical_plan(edits.filter("wiki != '' AND NOT bot"))
    assert plan.count("from_json(StructField(items") == 1
    # The only other parse is a fallback for rare records with a fractional number in a string field.
    assert plan.count("from_json(") - plan.count("THEN from_json(") == 1
    assert "Python" not in plan
