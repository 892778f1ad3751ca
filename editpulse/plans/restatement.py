"""Daily counts by event date, published at end of day and restated for late-arriving edits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import arrival_date, event_date, has_event_time
from editpulse.sources.tables import EDITS
from editpulse.storage.parquet import merge_into_partitions, read_table, replace_table
from editpulse.storage.workspace import materialize, new_scratch_path

DAILY_COUNTS_SCHEMA = (
    "event_date date, wiki string, published_edits bigint, late_edits bigint, "
    "total_edits bigint, restated_at timestamp"
)


def _is_late() -> Column:
    return arrival_date() > F.col("event_date")


def _with_event_date(edits: DataFrame) -> DataFrame:
    return edits.filter(has_event_time()).withColumn("event_date", event_date())


def _count_daily_edits(edits: DataFrame) -> DataFrame:
    return edits.groupBy("event_date", "wiki").agg(
        F.count_if(~_is_late()).alias("published_edits"),
        F.count_if(_is_late()).alias("late_edits"),
        F.count("*").alias("total_edits"),
        F.max(F.when(_is_late(), F.col("arrived_at"))).alias("restated_at"),
    )


def publish_daily_counts(edits: DataFrame, path: str) -> None:
    """Write counts of edits that arrived before their UTC day ended, partitioned by event date."""
    replace_table(
        _count_daily_edits(_with_event_date(edits).filter(~_is_late())),
        path,
        "event_date",
    )


def restate_late_days(edits: DataFrame, path: str) -> None:
    """Restate the dates that have late edits, leaving all other partitions untouched.

    `edits` must contain every late edit received so far for these dates. The late count replaces
    the stored value instead of incrementing it, which makes restatement idempotent.
    """

    def merge_corrections(df: DataFrame) -> DataFrame:
        value_columns = ("published_edits", "late_edits", "restated_at")
        merged = df.groupBy("event_date", "wiki").agg(
            *[F.max(c).alias(c) for c in value_columns]
        )
        return merged.withColumn(
            "total_edits", F.col("published_edits") + F.col("late_edits")
        )

    corrections = materialize(
        _count_daily_edits(_with_event_date(edits).filter(_is_late())), "corrections"
    )
    merge_into_partitions(corrections, path, "event_date", merge_corrections)


def daily_counts_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily counts, restate them for late edits, and return the stored table."""
    edits = EDITS.read(spark, data_dir)
    path = new_scratch_path(spark, "daily-counts")
    publish_daily_counts(edits, path)
    restate_late_days(edits, path)
    return read_table(spark, path, DAILY_COUNTS_SCHEMA)
