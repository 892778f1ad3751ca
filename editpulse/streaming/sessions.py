"""Sessionize edits by user and emit each session when it closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import null_if_empty, is_non_empty
from editpulse.functions.times import MINUTE
from editpulse.sources import replay
from editpulse.sources.payloads import apply_watermark, decode_with_event_time
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.streaming.runner import materialize_stream


def editor_sessions(records: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Aggregate each user's edits into session windows with an inactivity gap of `gap_seconds`.

    In append mode, a session is emitted once the watermark passes the end of the gap.
    State for an open session holds its aggregates and distinct wikis, not individual edits.
    """
    edits = decode_with_event_time(records, "user", "wiki", "bot").filter(
        is_non_empty("user")
    )
    session_window = F.session_window("event_time", f"{gap_seconds} seconds")
    return (
        apply_watermark(edits)
        .groupBy("user", session_window)
        .agg(
            F.timestamp_seconds(F.min("timestamp")).alias("first_edit"),
            F.timestamp_seconds(F.max("timestamp")).alias("last_edit"),
            F.count("*").alias("edit_count"),
            F.count_if("bot").alias("bot_edits"),
            F.size(F.collect_set(null_if_empty("wiki"))).cast("bigint").alias("wikis"),
        )
        .drop("session_window")
    )


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained stream and return the closed sessions."""
    return materialize_stream(
        editor_sessions(
            replay.replay_single_batch(spark, data_dir, STREAM_RECORDS).read()
        )
    )
