"""Estimate distinct editors and pages per sliding window and wiki."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.sketches import distinct_estimate, fingerprint
from editpulse.functions.times import sliding_window, window_bounds
from editpulse.sources import replay
from editpulse.sources.payloads import apply_watermark, decode_with_event_time
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, for_each_epoch


def active_editors_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of estimates, keyed by window and wiki."""
    columns = "window_start timestamp, wiki string, edit_count bigint, editors bigint, titles bigint"
    return VersionedTable(spark, path, columns, keys=("window_start", "wiki"))


def keep_audiences(
    records: DataFrame, audiences: VersionedTable, settings: StreamSettings
) -> None:
    """Upsert exact edit counts and approximate distinct editors and titles per window and wiki.

    State per window and wiki is two bounded-size sketches, regardless of the number of editors.
    """
    edits = apply_watermark(decode_with_event_time(records, "wiki", "user", "title"))
    hashed = edits.select(
        "event_time", "wiki", fingerprint("user"), fingerprint("title")
    )
    window_counts = hashed.groupBy(sliding_window(), "wiki").agg(
        F.count("*").alias("edit_count"),
        distinct_estimate("user").alias("editors"),
        distinct_estimate("title").alias("titles"),
    )
    audiences.claim(settings.checkpoint)
    for_each_epoch(
        window_counts.select(*window_bounds(), "*").drop("window"),
        audiences.upsert,
        settings,
    )


def stream_approx_active_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return estimates for all windows, including open ones."""
    scratch_dir = new_scratch_path(spark, "audiences")
    audiences = active_editors_table(spark, f"{scratch_dir}/audiences")
    records = replay.replay_single_batch(spark, data_dir, STREAM_RECORDS).read()
    keep_audiences(records, audiences, StreamSettings(f"{scratch_dir}/checkpoint"))
    return audiences.read()
