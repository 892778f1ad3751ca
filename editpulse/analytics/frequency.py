"""All-time edit frequency per page, the long-term baseline for trend analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import null_if_empty, has_page_key
from editpulse.functions.times import DAY, MINUTE, floor_to, has_event_time
from editpulse.operators.skew import transform_by_key
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS
from editpulse.storage.parquet import replace_table
from editpulse.storage.workspace import new_scratch_path


def _frequency_aggregates() -> list[Column]:
    """Return per-page aggregates over rows holding a count of `edits` and the preceding `gap`.

    `all_pauses` is the page's total gap count; `shorter_pauses` is the running count by gap length.
    """

    def gap_at(position: Column) -> Column:
        return F.min(F.when(F.col("shorter_pauses") >= position, F.zeroifnull("gap")))

    median_pos = (F.col("all_pauses") + 1) / 2
    return [
        F.sum("edits").alias("total_edits"),
        F.count_if("opens_day").alias("active_days"),
        F.timestamp_seconds(F.min("first")).alias("first_edit"),
        F.timestamp_seconds(F.max("last")).alias("last_edit"),
        ((gap_at(F.floor(median_pos)) + gap_at(F.ceil(median_pos))) / 2).alias(
            "median_gap_seconds"
        ),
    ]


def _frequency_stats(edits: DataFrame) -> DataFrame:
    page_window = Window.partitionBy(*PAGE_KEYS)
    previous_timestamp = F.lag("timestamp").over(page_window.orderBy("timestamp"))
    editor_rank = F.dense_rank().over(page_window.orderBy(F.asc_nulls_last("user")))
    gaps = edits.withColumn("previous", previous_timestamp).select(
        *PAGE_KEYS,
        F.lit(1).alias("edits"),
        F.col("timestamp").alias("first"),
        F.col("timestamp").alias("last"),
        (F.col("timestamp") - F.col("previous")).alias("gap"),
        (~floor_to("timestamp", DAY).eqNullSafe(floor_to("previous", DAY))).alias(
            "opens_day"
        ),
        F.when(F.col("user").isNotNull(), editor_rank)
        .otherwise(0)
        .alias("editor_number"),
    )
    # A page's first edit has a null gap, which sorts first.
    gap_window = page_window.orderBy("gap")
    unbounded_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_gaps = gaps.withColumns(
        {
            "all_pauses": F.count("gap").over(unbounded_window),
            "shorter_pauses": F.row_number().over(gap_window) - 1,
        }
    )
    editor_count = F.max("editor_number").cast("bigint").alias("editors")
    return ranked_gaps.groupBy(*PAGE_KEYS).agg(*_frequency_aggregates(), editor_count)


def _gap_histogram(edits: DataFrame) -> DataFrame:
    """Build a histogram of `gap` lengths per page and day, with the counts in `pauses`.

    Edits are sorted only within each day. A day can contain at most 416 distinct gap lengths,
    so even the hottest page shuffles few rows to the task that merges its days.
    """
    per_second_counts = edits.groupBy(*PAGE_KEYS, "timestamp").count()
    day_window = Window.partitionBy(*PAGE_KEYS, "day").orderBy("timestamp")
    daily_histogram = (
        per_second_counts.withColumn("day", floor_to("timestamp", DAY))
        .withColumn("gap", F.col("timestamp") - F.lag("timestamp").over(day_window))
        .groupBy(*PAGE_KEYS, "day", "gap")
        .agg(
            F.count("*").alias("pauses"),
            F.sum("count").alias("edits"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    prior_days_window = (
        Window.partitionBy(*PAGE_KEYS)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cross_day_gap = F.col("first") - F.max("last").over(prior_days_window)
    is_first_of_day = F.col("gap").isNull()
    return daily_histogram.withColumns(
        {"opens_day": is_first_of_day, "gap": F.coalesce("gap", cross_day_gap)}
    )


def _hot_page_frequency_stats(edits: DataFrame) -> DataFrame:
    page_window = Window.partitionBy(*PAGE_KEYS)
    cumulative_window = page_window.orderBy("gap").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # The row for the page's first edit represents the zero-length gaps between same-second edits.
    zero_gap_count = F.sum(F.col("edits") - F.col("pauses")).over(page_window)
    ranked_gaps = _gap_histogram(edits).withColumns(
        {
            "all_pauses": F.sum("edits").over(page_window) - 1,
            "shorter_pauses": zero_gap_count
            + F.sum("pauses").over(cumulative_window)
            - 1,
        }
    )
    editor_counts = edits.groupBy(*PAGE_KEYS).agg(
        F.count_distinct("user").alias("editors")
    )
    return (
        ranked_gaps.groupBy(*PAGE_KEYS)
        .agg(*_frequency_aggregates())
        .join(editor_counts, list(PAGE_KEYS))
    )


def edit_frequency(edits: DataFrame) -> DataFrame:
    """Compute each page's all-time edits, editors, active days, edit rate and exact median gap.

    The rate uses the time span of the full history, so it is comparable across pages.
    """
    valid_edits = edits.filter(has_page_key() & has_event_time()).withColumn(
        "user", null_if_empty("user")
    )
    span_minutes = valid_edits.agg(
        (F.max("timestamp") - F.min("timestamp")) / MINUTE
    ).scalar()
    return transform_by_key(
        valid_edits, PAGE_KEYS, _frequency_stats, _hot_page_frequency_stats
    ).select(
        *PAGE_KEYS,
        "total_edits",
        "editors",
        "active_days",
        "first_edit",
        "last_edit",
        F.try_divide("total_edits", span_minutes).alias("edits_per_minute"),
        "median_gap_seconds",
    )


def title_edit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-page history view and return it."""
    frequency = edit_frequency(EDITS.read(spark, data_dir))
    return replace_table(frequency, new_scratch_path(spark, "page-history"))
