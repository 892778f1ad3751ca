"""Count edits per page in sliding windows, emitting each window once it is finalized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import has_page_key
from editpulse.functions.times import sliding_window, window_bounds
from editpulse.schemas import PAGE_KEYS
from editpulse.sources import replay
from editpulse.sources.payloads import apply_watermark, decode_with_event_time
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.streaming.runner import materialize_stream


def page_window_counts(records: DataFrame) -> DataFrame:
    """Count edits and bot edits per sliding window and page over a stream of records.

    In append mode, a window is emitted once the watermark passes its end.
    """
    edits = decode_with_event_time(records, *PAGE_KEYS, "bot").filter(has_page_key())
    return (
        apply_watermark(edits)
        .groupBy(sliding_window(), *PAGE_KEYS)
        .agg(F.count("*").alias("edit_count"), F.count_if("bot").alias("bot_edits"))
        .select(*window_bounds(), *PAGE_KEYS, "edit_count", "bot_edits")
    )


def stream_title_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained stream and return per-page counts for the closed windows."""
    return materialize_stream(
        page_window_counts(
            replay.replay_single_batch(spark, data_dir, STREAM_RECORDS).read()
        )
    )
