"""Quantiles and maximum of the edit-to-arrival lag, used to choose the allowed lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.sketches import merge_group
from editpulse.functions.times import has_event_time
from editpulse.sources.tables import EDITS

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The KLL sketch is exact up to this many values. Beyond that, its rank error is within 0.04% at
# 99% confidence. The sketch is randomised, so two runs may differ by that much.
SKETCH_SIZE = 8_192


def lag_quantiles(edits: DataFrame) -> DataFrame:
    """Return approximate lag quantiles and the exact maximum lag per wiki, in milliseconds."""
    lag_ms = F.unix_millis("arrived_at") - F.col("timestamp") * 1000
    partial_aggs = (
        edits.filter(has_event_time())
        .groupBy("wiki", merge_group())
        .agg(
            F.count("*").alias("records"),
            F.kll_sketch_agg_bigint(lag_ms, SKETCH_SIZE).alias("lags"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("lags", SKETCH_SIZE)
    probabilities = F.lit(list(QUANTILES.values()))
    wiki_stats = partial_aggs.groupBy("wiki").agg(
        F.sum("records").alias("records"),
        F.kll_sketch_get_quantile_bigint(merged_sketch, probabilities).alias(
            "quantiles"
        ),
        F.max("max_lag_ms").alias("max_lag_ms"),
    )
    quantiles = [
        F.get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return wiki_stats.select("wiki", "records", *quantiles, "max_lag_ms")


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p95, p99 and maximum arrival lag per wiki over the edit history."""
    return lag_quantiles(EDITS.read(spark, data_dir))
