"""Serving table with the current count per window and wiki, upserted from the epochs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, floor_to
from editpulse.operators.spans import get_time_range
from editpulse.sources.tables import SPEED_EPOCHS
from editpulse.storage.parquet import merge_into_partitions, read_table
from editpulse.storage.workspace import new_scratch_path

WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, wiki string, "
    "edit_count bigint, written_at timestamp"
)

# Ordering columns for deduplication: the greatest row per window and wiki is kept.
PRECEDENCE = ("written_at", "edit_count", "window_end")


def upsert_counts(epoch_rows: DataFrame, path: str) -> None:
    """Upsert epoch rows into the table at `path`. Idempotent and order-independent.

    The row with the latest `written_at` is kept, whether stored or incoming. The table is
    partitioned by window hour, so a live upsert rewrites one or two partitions.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("window_hour", "window_start", "wiki")
        latest = grouped.agg(F.max(F.struct(*PRECEDENCE)).alias("winner"))
        return latest.select("window_hour", "window_start", "wiki", "winner.*")

    window_hour = floor_to(F.unix_seconds("window_start"), HOUR).alias("window_hour")
    updates = epoch_rows.select(window_hour, "window_start", "wiki", *PRECEDENCE)
    merge_into_partitions(updates, path, "window_hour", deduplicate)


def read_counts_since(spark: SparkSession, path: str, start_second: int) -> DataFrame:
    """Read the stored counts of windows that start in the hour of `start_second` or later."""
    stored = read_table(spark, path, f"{WINDOW_COUNTS_SCHEMA}, window_hour bigint")
    return stored.filter(F.col("window_hour") > start_second - HOUR).drop("window_hour")


def speed_view_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all but the last two minutes of epochs, upsert the remainder, and return the table."""
    epochs = SPEED_EPOCHS.read(spark, data_dir)
    cutoff_micros = (
        get_time_range(epochs, "written_at").last_micros
        - 2 * MINUTE * MICROS_PER_SECOND
    )
    is_recent = F.col("written_at") >= F.timestamp_micros(F.lit(cutoff_micros))
    path = new_scratch_path(spark, "current-counts")
    upsert_counts(epochs.filter(~is_recent), path)
    upsert_counts(epochs.filter(is_recent), path)
    return read_table(spark, path, WINDOW_COUNTS_SCHEMA)
