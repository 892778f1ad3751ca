"""Measure event-to-arrival latency by ingestion rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    arrival_lag_micros,
    arrival_second,
    floor_to,
    has_event_time,
)
from editpulse.operators.joins import skew_aware_join
from editpulse.operators.ordering import SLICE, sum_aggregate, with_preceding_aggregates
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

# Lower bounds of the ingestion rate bands, in records per second.
RATE_BANDS = (0, 5, 20, 50, 100, 200)
TRIGGER_MICROS = MINUTE * MICROS_PER_SECOND


def _lag_statistics(histogram: DataFrame) -> DataFrame:
    """Compute the exact mean and percentiles per band from a histogram of `lag` in microseconds."""
    by_second = histogram.withColumn(SLICE, floor_to("lag", MICROS_PER_SECOND))
    cumulative_counts = with_preceding_aggregates(
        by_second, ["rate_band"], ["lag"], below=sum_aggregate("count")
    )
    # Safe to broadcast: one row for each of a few fixed bands.
    band_sizes = F.broadcast(
        histogram.groupBy("rate_band").agg(F.sum("count").alias("size"))
    )
    lag_seconds = F.col("lag") / MICROS_PER_SECOND

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("below") + F.col("count")) * 100 >= F.col(
            "size"
        ) * percent
        return F.min(F.when(reaches_percentile, lag_seconds))

    return (
        cumulative_counts.join(band_sizes, "rate_band")
        .groupBy("rate_band")
        .agg(
            (F.sum(lag_seconds * F.col("count")) / F.sum("count")).alias("mean_lag"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.sum(F.when(F.col("lag") > TRIGGER_MICROS, F.col("count"))).alias(
                "over_trigger"
            ),
        )
    )


def lag_by_rate(edits: DataFrame, bands: Sequence[int] = RATE_BANDS) -> DataFrame:
    """Summarize lag in seconds by ingestion rate (records per second), bucketed into `bands`.

    `over_trigger` counts the records whose lag exceeds the speed layer's trigger interval.
    """
    arrivals = edits.withColumn("second", arrival_second())
    rate_band = F.greatest(
        F.lit(0), *[F.when(F.col("count") >= bound, bound) for bound in bands]
    )
    rates = materialize(
        arrivals.groupBy("second").count().withColumn("rate_band", rate_band), "rates"
    )
    load_stats = rates.groupBy("rate_band").agg(
        F.count("*").alias("seconds"), F.sum("count").alias("records")
    )
    lags = arrivals.filter(has_event_time()).select(
        "second", arrival_lag_micros().alias("lag")
    )
    histogram = (
        skew_aware_join(lags, rates.drop("count"), ["second"])
        .groupBy("rate_band", "lag")
        .count()
    )
    lag_stats = _lag_statistics(materialize(histogram, "lags"))
    return load_stats.join(lag_stats, "rate_band", "left").fillna({"over_trigger": 0})


def latency_by_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per ingestion rate band for the edit history."""
    return lag_by_rate(EDITS.read(spark, data_dir))
