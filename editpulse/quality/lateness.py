"""Measure late records dropped from the live counts, to help tune the watermark delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import (
    DAY,
    LATENESS_SECONDS,
    MINUTE,
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    arrival_second,
    floor_to,
    has_event_time,
    utc_date,
)
from editpulse.operators.ordering import SLICE, max_aggregate, with_preceding_aggregates
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

LATENESS_THRESHOLDS = (LATENESS_SECONDS, 120, 600, 3600)
WINDOWS_PER_EDIT = WINDOW_SECONDS // SLIDE_SECONDS


def count_watermark_drops(
    edits: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count edits dropped from some or all windows, per lateness threshold and arrival date.

    Each arrival minute is treated as one micro-batch. Its watermark is the maximum event time of
    all earlier batches minus the threshold in seconds, and closes windows ending at or before it.
    """
    pane_counts = (
        edits.filter(has_event_time())
        .groupBy(
            floor_to(arrival_second(), MINUTE).alias("delivery"),
            floor_to("timestamp", SLIDE_SECONDS).alias("pane"),
        )
        .agg(F.count("*").alias("records"), F.max("timestamp").alias("newest"))
    )
    pane_counts = materialize(pane_counts, "deliveries")
    micro_batches = pane_counts.groupBy("delivery").agg(F.max("newest").alias("newest"))
    by_day = micro_batches.withColumn(SLICE, floor_to("delivery", DAY))
    max_event_times = with_preceding_aggregates(
        by_day, [], ["delivery"], newest_before=max_aggregate("newest")
    )

    watermark = F.col("newest_before") - F.col("allowance_seconds")
    closed_windows = F.floor((watermark - F.col("pane")) / SLIDE_SECONDS)
    lost_windows = F.least(
        F.greatest(closed_windows, F.lit(0)), F.lit(WINDOWS_PER_EDIT)
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    return (
        pane_counts.join(max_event_times.drop("newest"), "delivery")
        .withColumn("allowance_seconds", F.explode(F.lit(list(thresholds))))
        .groupBy("allowance_seconds", utc_date("delivery").alias("arrival_date"))
        .agg(
            F.sum("records").alias("records"),
            count_records_if(lost_windows == 0).alias("fully_counted"),
            count_records_if(lost_windows.between(1, WINDOWS_PER_EDIT - 1)).alias(
                "partly_counted"
            ),
            count_records_if(lost_windows == WINDOWS_PER_EDIT).alias("dropped"),
            F.sum(lost_windows * F.col("records")).alias("lost_windows"),
        )
    )


def late_record_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late record loss for the current 30-second watermark delay and three longer delays."""
    return count_watermark_drops(EDITS.read(spark, data_dir))
