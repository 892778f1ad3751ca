"""Predict whether a currently busy page will be edited again in the next five minutes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import has_page_key
from editpulse.functions.times import (
    DAY,
    HOUR,
    WINDOW_SECONDS,
    floor_to,
    has_event_time,
)
from editpulse.models.classifier import fit_probability_column
from editpulse.operators.spans import get_time_range
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

PERIOD = WINDOW_SECONDS
MIN_BUSY_EDITS = 2
LOOKBACKS = {"last_period": PERIOD, "last_hour": HOUR, "last_day": DAY}


def busy_periods(edits: DataFrame, now: int) -> DataFrame:
    """Return each page's busy periods whose `continued` label is known at `now` (epoch seconds).

    All other columns depend only on edits with an event time before the end of the period.
    """
    offset = F.col("timestamp") % PERIOD
    periods = (
        edits.filter(has_page_key() & has_event_time())
        .groupBy(*PAGE_KEYS, floor_to("timestamp", PERIOD).alias("start"))
        .agg(
            F.count("*").alias("edit_count"),
            F.count_if("bot").alias("bot_edits"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            (F.min(F.xxhash64("user")) != F.max(F.xxhash64("user"))).alias(
                "several_editors"
            ),
        )
    )
    # Skew is bounded: after aggregation, a page has at most 288 rows per day.
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("start")

    def count_edits_before(seconds_ago: int) -> Column:
        frame = page_window.rangeBetween(Window.unboundedPreceding, -seconds_ago - 1)
        return F.zeroifnull(F.sum("edit_count").over(frame))

    continued = F.lead("start").over(page_window).eqNullSafe(F.col("start") + PERIOD)
    lookback_counts = {
        name: count_edits_before(0) - count_edits_before(seconds)
        for name, seconds in LOOKBACKS.items()
    }
    return periods.withColumns({"continued": continued, **lookback_counts}).filter(
        (F.col("edit_count") >= MIN_BUSY_EDITS) & (F.col("start") + 2 * PERIOD <= now)
    )


def _features() -> list[Column]:
    bot_share = F.col("bot_edits") / F.col("edit_count")
    log_idle_seconds = F.log(PERIOD - F.col("last_offset"))
    return [
        F.log("edit_count"),
        F.col("several_editors").cast("int"),
        bot_share,
        log_idle_seconds,
        log_idle_seconds * bot_share,
        F.col("last_offset") / PERIOD,
        (F.col("last_offset") - F.col("first_offset")) / PERIOD,
        *[F.log1p(name) for name in LOOKBACKS],
    ]


def score_periods(edits: DataFrame, now: int, holdout_start: int) -> DataFrame:
    """Train on data before `holdout_start` and score each busy period's continuation."""
    periods = materialize(busy_periods(edits, now), "busy-periods")
    # Also exclude the last period before the cutoff, as its label would leak holdout data.
    training = periods.filter(F.col("start") + 2 * PERIOD <= holdout_start)
    return periods.select(
        *PAGE_KEYS,
        F.timestamp_seconds("start").alias("period_start"),
        "edit_count",
        "continued",
        (F.col("start") >= holdout_start).alias("held_out"),
        fit_probability_column(training, "continued", _features()).alias("score"),
    )


def title_trend_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history's busy periods, holding out its latest day and the one before."""
    edits = EDITS.read(spark, data_dir)
    time_range = get_time_range(edits)
    return score_periods(edits, time_range.last_second, time_range.last_midnight - DAY)
