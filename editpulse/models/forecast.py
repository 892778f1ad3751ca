"""Forecast each wiki's hourly edit counts one day ahead.

The forecast is a product of three factors, each estimated at a granularity with enough data:
daily volume across all wikis, the wiki's share of that volume, and its hourly profile. Each
factor uses the full history, with weights that decay with age.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import is_non_empty
from editpulse.functions.times import (
    DAY,
    HOUR,
    floor_to,
    has_event_time,
    utc_hour_of_day,
)
from editpulse.operators.spans import get_time_range
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

HOURS = range(24)

# Age at which a day has half weight. The weight keeps decaying but never reaches 0.
HALF_WEIGHT_DAYS = 7

# Weight of a same-weekday volume relative to the median daily volume.
SAME_WEEKDAY_WEIGHT = 6

# Prior strength: the global hourly profile counts as this many of a wiki's own edits.
HOURLY_PRIOR_EDITS = 100


def _day_weight() -> Column:
    return 1 / (1 + F.pow(F.col("days_ago") / HALF_WEIGHT_DAYS, 2))


def _expected_volume(history: DataFrame) -> float:
    """Estimate daily volume by blending the weighted median with same-weekday volumes."""
    daily_volumes = history.groupBy("days_ago").agg(F.sum("count").alias("volume"))
    median = (
        daily_volumes.agg(
            F.percentile("volume", 0.5, F.ceil(1e6 * _day_weight()))
        ).first()[0]
        or 0.0
    )
    # Exclude outliers so that a partially recorded day or a spike cannot dominate the forecast.
    same_weekdays = daily_volumes.filter(
        (F.col("days_ago") % 7 == 0) & F.col("volume").between(median / 2, median * 2)
    )
    weight = SAME_WEEKDAY_WEIGHT * _day_weight()
    blended = (median + F.sum(weight * F.col("volume"))) / (1 + F.sum(weight))
    return same_weekdays.agg(blended).first()[0] or median


def forecast_day(edits: DataFrame, day_start: int) -> DataFrame:
    """Forecast the 24 hours from `day_start` (epoch seconds) for every wiki with earlier edits.

    `forecast` uses only earlier edits. `actual` and the naive baseline `previous_day` are included
    for evaluation.
    """
    days_ago = (
        ((day_start - floor_to("timestamp", DAY)) / DAY).cast("int").alias("days_ago")
    )
    counts = (
        edits.filter(
            is_non_empty("wiki")
            & has_event_time()
            & (F.col("timestamp") < day_start + DAY)
        )
        .groupBy("wiki", days_ago, utc_hour_of_day("timestamp").alias("hour"))
        .count()
    )
    counts = materialize(counts, "hourly-counts")
    is_history = F.col("days_ago") > 0
    weighted_count = F.col("count") * _day_weight()
    volume = _expected_volume(counts.filter(is_history))

    edits_by_hour = dict(
        counts.filter(is_history).groupBy("hour").agg(F.sum(weighted_count)).collect()
    )
    total_edits = sum(edits_by_hour.values()) or 1.0
    global_hourly_share = F.get(
        F.lit([edits_by_hour.get(hour, 0) / total_edits for hour in HOURS]), "hour"
    )

    def count_edits_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    hour_spine = (
        counts.select("wiki")
        .distinct()
        .withColumn("hour", F.explode(F.lit(list(HOURS))))
    )
    wiki_window = Window.partitionBy("wiki")
    hourly_stats = (
        counts.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("wiki", "hour")
        .agg(
            count_edits_where(F.col("days_ago") == 0).alias("actual"),
            count_edits_where(F.col("days_ago") == 1).alias("previous_day"),
            F.sum(F.when(is_history, weighted_count).otherwise(0)).alias("hour_edits"),
            F.max("days_ago").alias("age"),
        )
        .withColumns(
            {
                "wiki_edits": F.sum("hour_edits").over(wiki_window),
                "age": F.max("age").over(wiki_window),
            }
        )
    )
    hourly_share = (F.col("hour_edits") + HOURLY_PRIOR_EDITS * global_hourly_share) / (
        F.col("wiki_edits") + HOURLY_PRIOR_EDITS
    )
    return hourly_stats.filter(F.col("age") > 0).select(
        "wiki",
        F.timestamp_seconds(F.col("hour").cast("bigint") * HOUR + day_start).alias(
            "hour_start"
        ),
        "actual",
        "previous_day",
        (volume * (F.col("wiki_edits") / total_edits) * hourly_share).alias("forecast"),
    )


def wiki_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last complete UTC day of the history from the days before it."""
    edits = EDITS.read(spark, data_dir)
    return forecast_day(edits, get_time_range(edits).last_midnight - DAY)
