"""Backfill the speed layer's streaming counts in batch, including late-arriving records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.times import (
    MINUTE,
    WINDOW_SECONDS,
    arrival_second,
    floor_to,
    has_event_time,
)
from editpulse.operators.ordering import SLICE
from editpulse.operators.sliding import by_hour, explode_windows, sliding_counts
from editpulse.operators.spans import get_time_range
from editpulse.sources.epochs import read_epochs
from editpulse.sources.payloads import decode_with_event_time
from editpulse.sources.tables import EDITS, STREAM_RECORDS
from editpulse.storage.parquet import replace_partitions, replace_table
from editpulse.storage.workspace import new_scratch_path


def _window_bounds() -> tuple[Column, Column]:
    return (
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + WINDOW_SECONDS).alias("window_end"),
    )


def wiki_window_counts(edits: DataFrame) -> DataFrame:
    """Count edits per sliding window and wiki, including late arrivals."""
    counts = sliding_counts(edits.filter(has_event_time()), ["wiki"])
    return counts.select(*_window_bounds(), "wiki", "edit_count")


def backfill_window_counts(edits: DataFrame, output_path: str) -> DataFrame:
    """Overwrite `output_path` with window counts for the full history and read the table back."""
    return replace_table(wiki_window_counts(edits), output_path)


def compute_epoch_updates(records: DataFrame, first_minute: int) -> DataFrame:
    """Compute the updates a speed layer without a watermark would emit for each arrival minute.

    Epoch 0 is the minute starting at `first_minute`, a Unix timestamp in seconds.
    """
    epoch = F.floor((arrival_second() - first_minute) / MINUTE).alias("epoch")
    minute = floor_to("timestamp", MINUTE).alias("minute")
    panes = (
        decode_with_event_time(records, "wiki").groupBy("wiki", minute, epoch).count()
    )
    bucketed = by_hour(panes, ["wiki"], records.count())
    grouped = explode_windows(bucketed).groupBy("wiki", SLICE, "start", "epoch")
    cumulative_window = Window.partitionBy("wiki", SLICE, "start").orderBy("epoch")
    return grouped.agg(F.sum("count").alias("added")).select(
        "epoch",
        F.timestamp_seconds(first_minute + (F.col("epoch") + 1) * MINUTE).alias(
            "written_at"
        ),
        *_window_bounds(),
        "wiki",
        F.sum("added").over(cumulative_window).alias("edit_count"),
    )


def rebuild_epochs(
    records: DataFrame,
    output_path: str,
    epochs: list[int] | None = None,
    first_minute: int | None = None,
) -> None:
    """Overwrite the partitions for `epochs` (default: all with rows), leaving the others untouched.

    Epoch 0 starts at `first_minute`, which defaults to the arrival minute of the earliest record.
    """
    if first_minute is None:
        first_minute = get_time_range(records).first_minute
    updates = compute_epoch_updates(records, first_minute)
    if epochs is not None:
        updates = updates.filter(F.col("epoch").isin(epochs))
    replace_partitions(updates, output_path, "epoch")


def sliding_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill window counts from the typed edit history and return the stored result."""
    return backfill_window_counts(
        EDITS.read(spark, data_dir), new_scratch_path(spark, "window-counts")
    )


def speed_epoch_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all epoch partitions from the retained stream and return their rows."""
    output_path = new_scratch_path(spark, "epochs")
    rebuild_epochs(STREAM_RECORDS.read(spark, data_dir), output_path)
    epochs = read_epochs(spark, output_path)
    return epochs.select("epoch", "window_start", "window_end", "wiki", "edit_count")
