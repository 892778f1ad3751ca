"""Update the all-time counts incrementally, one day at a time, without a full recompute.

Each commit records the merged dates and the latest arrival time as a high-water mark. A partially
merged day is therefore completed by the next merge that covers it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import (
    DAY,
    arrival_date,
    epoch_seconds_to_date,
    date_to_epoch_seconds,
)
from editpulse.operators.joins import merge_counts
from editpulse.operators.spans import get_time_range
from editpulse.plans.batch_views import DIMENSIONS, count_by
from editpulse.sources.tables import EDITS
from editpulse.sources.typed_history import filter_by_arrival_time
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path


def counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned counts table, which records the last merge's action on each row."""
    schema = (
        "wiki string, type string, bot boolean, "
        "previous_edits bigint, added_edits bigint, total_edits bigint, action string"
    )
    return VersionedTable(spark, path, schema, keys=DIMENSIONS)


def get_merged_days(table: VersionedTable) -> list[date]:
    """Return the arrival dates already merged into the table."""
    return [
        date.fromisoformat(day) for day in table.last_commit().notes.get("days", [])
    ]


def merge_days_before(table: VersionedTable, edits: DataFrame, day: date) -> None:
    """Merge the uncounted edits that arrived before `day` (UTC)."""
    _merge_missing_edits(
        table, filter_by_arrival_time(edits, end=date_to_epoch_seconds(day))
    )


def merge_day(table: VersionedTable, edits: DataFrame, day: date) -> None:
    """Merge the uncounted edits that arrived on `day` (UTC)."""
    _merge_missing_edits(
        table,
        filter_by_arrival_time(
            edits, date_to_epoch_seconds(day), date_to_epoch_seconds(day) + DAY
        ),
    )


def _merge_missing_edits(table: VersionedTable, edits: DataFrame) -> None:
    merged_days = get_merged_days(table)
    high_water_mark = table.last_commit().notes.get("newest_arrival")
    is_missing = ~arrival_date().isin(merged_days)
    if high_water_mark is not None:
        is_missing |= F.col("arrived_at") > F.timestamp_micros(F.lit(high_water_mark))
    missing_edits = edits.filter(is_missing)
    max_arrival_by_day = dict(
        missing_edits.groupBy(arrival_date())
        .agg(F.unix_micros(F.max("arrived_at")))
        .collect()
    )
    if max_arrival_by_day:
        all_days = sorted(
            day.isoformat() for day in {*merged_days, *max_arrival_by_day}
        )
        _merge_counts(
            table,
            missing_edits,
            days=all_days,
            newest_arrival=max(high_water_mark or 0, *max_arrival_by_day.values()),
        )


def _merge_counts(
    table: VersionedTable, edits: DataFrame, **commit_metadata: object
) -> None:
    previous_counts = table.read().select(
        *DIMENSIONS, F.col("total_edits").alias("previous_edits")
    )
    added_counts = count_by(edits, *DIMENSIONS).withColumnRenamed(
        "total_edits", "added_edits"
    )
    merged = merge_counts(DIMENSIONS, previous_counts, added_counts)
    action = (
        F.when(F.col("previous_edits") == 0, "inserted")
        .when(F.col("added_edits") == 0, "unchanged")
        .otherwise("updated")
    )
    total = F.col("previous_edits") + F.col("added_edits")
    # Commit the counts and their coverage metadata atomically.
    table.replace(
        merged.withColumns({"total_edits": total, "action": action}), **commit_metadata
    )


def batch_views_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the counts for all days but the latest, merge that day in, and return the result."""
    edits = EDITS.read(spark, data_dir)
    latest_day = epoch_seconds_to_date(get_time_range(edits).last_second)
    table = counts_table(spark, new_scratch_path(spark, "all-time-counts"))
    merge_days_before(table, edits, latest_day)
    merge_day(table, edits, latest_day)
    return table.read()
