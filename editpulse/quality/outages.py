"""Detect ingestion outages and count the edits from each outage that were delivered afterwards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    arrival_second,
    floor_to,
)
from editpulse.operators.ordering import SLICE, max_aggregate, with_preceding_aggregates
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

FEED_TIMEOUT_SECONDS = 60


def _find_gaps(arrival_stats: DataFrame, timeout_seconds: int) -> DataFrame:
    panes = arrival_stats.groupBy("pane").agg(
        F.min("first").alias("gap_end"), F.max("last").alias("last")
    )
    by_day = panes.withColumn(SLICE, floor_to("pane", DAY))
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        with_preceding_aggregates(by_day, [], ["pane"], gap_start=max_aggregate("last"))
        .filter(gap_micros > timeout_seconds * MICROS_PER_SECOND)
        .select(
            "gap_start",
            "gap_end",
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def find_outages(
    edits: DataFrame, timeout_seconds: int = FEED_TIMEOUT_SECONDS
) -> DataFrame:
    """Find arrival gaps exceeding the timeout and count edits made in each that arrived later."""
    # A pane as long as the timeout cannot contain a gap, so only its first and last arrivals are
    # needed, and all of its arrivals fall on the same side of any gap.
    pane = floor_to(arrival_second(), timeout_seconds).alias("pane")
    arrival_stats = edits.groupBy(pane, "timestamp").agg(
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
        F.count("*").alias("records"),
    )
    arrival_stats = materialize(arrival_stats, "arrivals")
    gaps = materialize(_find_gaps(arrival_stats, timeout_seconds), "gaps")

    # Bin the range join by hour so each event time is compared with only a few gaps.
    first_gap_second = F.unix_seconds("gap_start") + 1
    last_gap_second = F.unix_seconds(F.timestamp_micros(F.unix_micros("gap_end") - 1))
    gap_hours = F.sequence(
        F.floor(first_gap_second / HOUR), F.floor(last_gap_second / HOUR)
    )
    recovery_stats = (
        arrival_stats.withColumn("hour", F.floor(F.col("timestamp") / HOUR))
        .join(gaps.withColumn("hour", F.explode(gap_hours)), "hour")
        .filter(F.col("timestamp").between(first_gap_second, last_gap_second))
        .filter(F.col("first") >= F.col("gap_end"))
        .groupBy("gap_start")
        .agg(F.sum("records").alias("caught_up"), F.max("last").alias("caught_up_at"))
    )
    return gaps.join(recovery_stats, "gap_start", "left").fillna({"caught_up": 0})


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival gaps in the edit history that exceed the feed's 60-second timeout."""
    return find_outages(EDITS.read(spark, data_dir))
