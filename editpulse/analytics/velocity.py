"""Page edit velocity: current edit rates compared with historical baselines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.analytics.history import to_edit_counts, history_seconds, page_history
from editpulse.functions.raw_filters import may_contain_integer
from editpulse.functions.records import has_page_key
from editpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WINDOW_SECONDS,
    event_time,
    has_event_time,
    event_time_in_range,
)
from editpulse.operators.joins import skew_aware_join, prefilter
from editpulse.operators.ordering import (
    min_aggregate,
    sum_aggregate,
    with_preceding_aggregates,
)
from editpulse.operators.ranking import with_rank
from editpulse.operators.skew import transform_by_key
from editpulse.operators.sliding import trailing_counts
from editpulse.operators.spans import get_time_range
from editpulse.schemas import PAGE_KEYS
from editpulse.session import shuffle_partitions
from editpulse.sources.payloads import decode, payload_text
from editpulse.sources.tables import EDITS, STREAM_RECORDS
from editpulse.storage.workspace import materialize


def rank_trending_pages(
    records: DataFrame, edit_counts: DataFrame, now: int
) -> DataFrame:
    """Rank pages by edit count in the five minutes before `now` (epoch seconds).

    `velocity` comes from the stream and `history_rate` from all earlier history in `edit_counts`,
    both in edits per minute. Their `ratio` is null for a page without history.
    """
    window_start = now - WINDOW_SECONDS
    candidates = records.filter(
        may_contain_integer(payload_text(), range(window_start, now))
    )
    live_edits = decode(candidates, *PAGE_KEYS, "timestamp").filter(
        has_page_key() & event_time_in_range(window_start, now)
    )
    recent_counts = materialize(
        live_edits.groupBy(*PAGE_KEYS).agg(F.count("*").alias("recent_edits")), "recent"
    )
    history = page_history(
        prefilter(edit_counts, recent_counts, PAGE_KEYS), window_start
    )

    velocity = F.col("recent_edits") / (WINDOW_SECONDS / MINUTE)
    history_rate = F.try_divide(
        "history_edits", history_seconds(edit_counts, window_start) / MINUTE
    )
    return (
        with_rank(recent_counts, "recent_edits")
        .join(history, list(PAGE_KEYS), "left")
        .select(
            *PAGE_KEYS,
            "recent_edits",
            F.zeroifnull("history_edits").alias("history_edits"),
            velocity.alias("velocity"),
            F.zeroifnull(history_rate).alias("history_rate"),
            F.try_divide(velocity, history_rate).alias("ratio"),
            "rank",
        )
    )


def _with_running_counts(records: DataFrame) -> DataFrame:
    """Deduplicate records and add per-page `edits_so_far`, `earlier_edits` and `first_second`."""
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("timestamp")
    cumulative_window = page_window.rangeBetween(Window.unboundedPreceding, 0)
    history_window = page_window.rangeBetween(
        Window.unboundedPreceding, -WINDOW_SECONDS
    )
    return records.distinct().withColumns(
        {
            "edits_so_far": F.count("*").over(cumulative_window),
            "earlier_edits": F.count("*").over(history_window),
            "first_second": F.min("timestamp").over(cumulative_window),
        }
    )


def _with_hot_page_running_counts(records: DataFrame) -> DataFrame:
    """Compute the same result as `_with_running_counts` for skewed page keys.

    Per-second counts are accumulated in daily buckets and then joined back to the records.
    """
    records = materialize(records.distinct(), "hot-records")
    counts_per_second = records.groupBy(*PAGE_KEYS, "timestamp").agg(
        F.count("*").alias("edits")
    )
    aggregates = with_preceding_aggregates(
        trailing_counts(counts_per_second, PAGE_KEYS),
        PAGE_KEYS,
        ["timestamp"],
        edits_before=sum_aggregate("edits"),
        first_before=min_aggregate("timestamp"),
    )
    cumulative_edits = F.col("edits_before") + F.col("edits")
    running_counts = aggregates.select(
        *PAGE_KEYS,
        "timestamp",
        cumulative_edits.alias("edits_so_far"),
        (cumulative_edits - F.col("recent_edits")).alias("earlier_edits"),
        F.least("first_before", "timestamp").alias("first_second"),
    )
    # Pin the partition count: one page's rows compress so well that AQE would coalesce partitions.
    join_keys = [*PAGE_KEYS, "timestamp"]
    num_partitions = shuffle_partitions(records.sparkSession)
    return skew_aware_join(
        records, running_counts.repartition(num_partitions, *join_keys), join_keys
    )


def velocity_at_each_edit(edits: DataFrame) -> DataFrame:
    """Compare the page's trailing five-minute edit rate with its lifetime rate at each record.

    Rows are point-in-time correct (no later events are used), so they can backtest alert rules.
    """
    records = edits.filter(has_page_key() & has_event_time()).select(
        "record_id", *PAGE_KEYS, "timestamp"
    )
    recent_edits = F.col("edits_so_far") - F.col("earlier_edits")
    baseline_rate = F.col("edits_so_far") / (F.col("timestamp") - F.col("first_second"))
    return transform_by_key(
        records, PAGE_KEYS, _with_running_counts, _with_hot_page_running_counts
    ).select(
        "record_id",
        *PAGE_KEYS,
        event_time().alias("event_time"),
        recent_edits.alias("recent_edits"),
        "earlier_edits",
        F.when(
            F.col("earlier_edits") > 0, recent_edits / WINDOW_SECONDS / baseline_rate
        ).alias("ratio"),
    )


def decayed_edit_counts(
    edits: DataFrame,
    now: int,
    short_half_life: int = WINDOW_SECONDS,
    long_half_life: int = DAY,
    max_idle: int = HOUR,
) -> DataFrame:
    """Compute exponentially decayed counts for pages edited within `max_idle` seconds before `now`.

    `momentum` is the short-term rate over the long-term rate: 1 for steady editing, and much
    higher during a spike.
    """
    age = now - F.col("timestamp")

    def decayed_count(half_life: int) -> Column:
        return F.sum(F.pow(F.lit(0.5), age / half_life))

    edits = edits.filter(has_page_key() & event_time_in_range(1, now))
    active_pages = (
        edits.filter(F.col("timestamp") >= now - max_idle).select(*PAGE_KEYS).distinct()
    )
    edits_by_page = prefilter(
        edits, materialize(active_pages, "active-pages"), PAGE_KEYS
    ).groupBy(*PAGE_KEYS)
    page_counts = edits_by_page.agg(
        decayed_count(short_half_life).alias("short_heat"),
        decayed_count(long_half_life).alias("long_heat"),
        F.min(age).alias("idle"),
    )
    momentum = (F.col("short_heat") / short_half_life) / (
        F.col("long_heat") / long_half_life
    )
    return (
        page_counts.filter(F.col("idle") <= max_idle)
        .drop("idle")
        .withColumn("momentum", momentum)
    )


def trending_titles_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare page edit rates in the stream's last five full minutes with their long-term rates."""
    records = STREAM_RECORDS.read(spark, data_dir)
    edit_counts = to_edit_counts(EDITS.read(spark, data_dir))
    return rank_trending_pages(
        records, edit_counts, get_time_range(records).last_minute
    )


def title_velocity_at_each_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page's edit velocity as of each edit in the history."""
    return velocity_at_each_edit(EDITS.read(spark, data_dir))


def title_decayed_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decayed counts for recently edited pages as of the history's last arrival minute."""
    edits = EDITS.read(spark, data_dir)
    return decayed_edit_counts(edits, get_time_range(edits).last_minute)
