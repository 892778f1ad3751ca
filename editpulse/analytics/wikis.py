"""Per-wiki activity profiles and edit volume compared with historical baselines."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import null_if_empty
from editpulse.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    arrival_date,
    floor_to,
    has_event_time,
    event_time_in_range,
)
from editpulse.operators.ranking import with_rank
from editpulse.operators.sliding import sliding_counts
from editpulse.operators.spans import TimeRange, get_time_range
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

COMMON_TYPES = ("edit", "new", "log", "categorize")


def activity_mix(edits: DataFrame) -> DataFrame:
    """Compute each wiki's event counts by type, bot share, and top editor's share of edits."""
    is_common_type = F.coalesce(F.col("type").isin(*COMMON_TYPES), F.lit(False))
    type_conditions = {f"type_{name}": F.col("type") == name for name in COMMON_TYPES}
    type_conditions["type_other"] = ~is_common_type
    user_counts = edits.groupBy("wiki", null_if_empty("user").alias("user")).agg(
        F.count("*").alias("edits"),
        F.count("bot").alias("flagged_either_way"),
        F.count_if("bot").alias("bot_edits"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in type_conditions.items()
        ],
    )
    named_user_edits = F.when(F.col("user").isNotNull(), F.col("edits"))
    user_sort_key = F.when(
        named_user_edits.isNotNull(), F.struct(-named_user_edits, "user")
    )
    return user_counts.groupBy("wiki").agg(
        F.sum("edits").alias("total_edits"),
        *[F.sum(name).alias(name) for name in type_conditions],
        F.try_divide(F.sum("bot_edits"), F.sum("flagged_either_way")).alias(
            "bot_share"
        ),
        F.min(user_sort_key)["user"].alias("top_user"),
        (F.max(named_user_edits) / F.sum("edits")).alias("top_user_share"),
    )


def daily_leaderboard(edits: DataFrame) -> DataFrame:
    """Rank wikis by cumulative edits at the end of each arrival date, with the change in rank."""
    daily_counts = edits.groupBy("wiki", arrival_date().alias("active_date")).count()
    daily_counts = materialize(daily_counts, "daily-counts")
    all_dates = daily_counts.agg(F.collect_set("active_date")).scalar()

    # Forward-fill each wiki's running total from one active date until the next.
    wiki_window = Window.partitionBy("wiki").orderBy("active_date")
    running_totals = daily_counts.withColumns(
        {
            "total_edits": F.sum("count").over(wiki_window),
            "next_date": F.lead("active_date").over(wiki_window),
            "calendar": all_dates,
        }
    )

    def is_in_fill_range(day: Column) -> Column:
        return (day >= F.col("active_date")) & F.coalesce(
            day < F.col("next_date"), F.lit(True)
        )

    is_active = F.col("arrival_date") == F.col("active_date")
    filled_totals = running_totals.withColumn(
        "arrival_date", F.explode(F.filter("calendar", is_in_fill_range))
    )
    filled_totals = filled_totals.select(
        "arrival_date",
        "wiki",
        F.when(is_active, F.col("count")).otherwise(0).alias("day_edits"),
        "total_edits",
    )
    previous_rank = F.lag("rank").over(
        Window.partitionBy("wiki").orderBy("arrival_date")
    )
    ranked = with_rank(filled_totals, "total_edits", ["arrival_date"])
    return ranked.withColumn("rank_change", previous_rank - F.col("rank"))


def hourly_anomalies(
    edits: DataFrame, arrival_range: TimeRange, baseline_days: int = 7
) -> DataFrame:
    """Compute z-scores of each wiki's hourly edits against the same hour on preceding days.

    Only complete hours with a full `baseline_days` baseline within `arrival_range` are scored. An
    hour without edits is also scored if its baseline has edits, to detect drops as well as spikes.
    """
    hour = floor_to("timestamp", HOUR).alias("hour")
    edits_by_hour = edits.filter(has_event_time()).groupBy("wiki", hour)
    scored_hour = F.col("hour") + F.col("days_ago") * DAY
    scoring_start = (
        math.ceil(arrival_range.first_micros / MICROS_PER_SECOND) + baseline_days * DAY
    )

    # Decimals keep the squares exact, so equal counts give a standard deviation of exactly zero.
    baseline_count = (
        F.when(F.col("days_ago") > 0, F.col("count"))
        .otherwise(0)
        .cast("decimal(15, 0)")
    )
    scaled_variance = baseline_days * F.sum(baseline_count * baseline_count) - F.sum(
        baseline_count
    ) * F.sum(baseline_count)
    hourly_stats = (
        edits_by_hour.count()
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .filter(scored_hour.between(scoring_start, arrival_range.last_second - HOUR))
        .groupBy("wiki", F.timestamp_seconds(scored_hour).alias("hour_start"))
        .agg(
            F.sum(F.when(F.col("days_ago") == 0, F.col("count")).otherwise(0)).alias(
                "edits"
            ),
            (F.sum(baseline_count).cast("double") / baseline_days).alias(
                "baseline_mean"
            ),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )
    deviation = F.col("edits") - F.col("baseline_mean")
    return hourly_stats.withColumn("z_score", F.try_divide(deviation, "baseline_sd"))


def rank_live_window(edits: DataFrame, start: int, now: int) -> DataFrame:
    """Compute each active wiki's percentile rank for the five minutes before `now`.

    The baseline is the wiki's earlier windows that begin at or after the minute boundary `start`
    and do not overlap the live window. Empty windows count as zeros without being materialized.
    """
    live_start = now - WINDOW_SECONDS
    last_baseline_start = live_start - WINDOW_SECONDS
    num_baseline_windows = F.lit(
        len(range(start, last_baseline_start + 1, SLIDE_SECONDS))
    )

    live_counts = (
        edits.filter(event_time_in_range(live_start, now)).groupBy("wiki").count()
    )
    baseline_histogram = (
        sliding_counts(edits.filter(event_time_in_range(start, live_start)), ["wiki"])
        .filter(F.col("start").between(start, last_baseline_start))
        .groupBy(F.col("wiki").alias("past_wiki"), "edit_count")
        .agg(F.count("*").alias("windows"))
    )
    num_at_or_above = F.sum(
        F.when(F.col("edit_count") >= F.col("count"), F.col("windows")).otherwise(0)
    )
    return (
        live_counts.join(
            baseline_histogram, F.col("wiki").eqNullSafe(F.col("past_wiki")), "left"
        )
        .fillna(0, ["edit_count", "windows"])
        .groupBy("wiki", F.col("count").alias("live_edits"))
        .agg(
            F.when(num_baseline_windows > 0, F.max("edit_count")).alias("past_peak"),
            F.try_divide(
                F.sum(F.col("edit_count") * F.col("windows")), num_baseline_windows
            ).alias("past_mean"),
            F.try_divide(
                num_baseline_windows - num_at_or_above, num_baseline_windows
            ).alias("percentile"),
        )
    )


def wiki_activity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity profile row per wiki in the history."""
    return activity_mix(EDITS.read(spark, data_dir))


def wiki_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time leaderboard as of the end of each day in the history."""
    return daily_leaderboard(EDITS.read(spark, data_dir))


def wiki_hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wiki's hourly edit counts against the same hour on the previous seven days."""
    edits = EDITS.read(spark, data_dir)
    return hourly_anomalies(edits, get_time_range(edits))


def wiki_live_window_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of the history's last five full minutes for each active wiki."""
    edits = EDITS.read(spark, data_dir)
    arrival_range = get_time_range(edits)
    return rank_live_window(
        edits, arrival_range.first_minute, arrival_range.last_minute
    )
