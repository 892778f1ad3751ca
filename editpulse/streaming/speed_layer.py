"""Speed layer: count edits per wiki in five-minute windows that slide every minute."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import (
    HOUR,
    WINDOW_SECONDS,
    timestamp_literal,
    sliding_window,
    window_bounds,
)
from editpulse.operators.preview import log_top_rows
from editpulse.operators.spans import get_time_range
from editpulse.sources import replay
from editpulse.sources.epochs import (
    get_latest_counts,
    next_free_epoch,
    read_epochs,
    write_epoch,
)
from editpulse.sources.payloads import (
    apply_watermark,
    decode_with_event_time,
    is_future_dated,
)
from editpulse.sources.stream import StreamSource
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.storage import files
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, for_each_epoch, run_with_restarts

log = logging.getLogger(__name__)

PREVIEW_ROWS = 15


def live_counts(records: DataFrame, max_lead_seconds: int | None = None) -> DataFrame:
    """Compute the running `edit_count` per window and wiki over a stream of records.

    If `max_lead_seconds` is set, records whose event time exceeds their arrival time by more
    than that are dropped.
    """
    edits = decode_with_event_time(records, "wiki")
    if max_lead_seconds is not None:
        edits = edits.filter(~is_future_dated(max_lead_seconds))
    windows = apply_watermark(edits).groupBy(sliding_window(), "wiki")
    return windows.agg(F.count("*").alias("edit_count")).select(
        *window_bounds(), "wiki", "edit_count"
    )


def run_speed_layer(
    source: StreamSource,
    output: str,
    settings: StreamSettings,
    starting_position: str = "latest",
    max_lead_seconds: int | None = None,
) -> Counter:
    """Write each micro-batch's updated counts to its own epoch directory under `output`.

    With a new checkpoint, numbering continues after the existing epochs. Restarting at 0 would
    leave a stale directory as the highest epoch, and the dashboard would keep serving it.
    """
    spark = source.spark
    first_epoch = files.load_or_compute(
        spark,
        f"{settings.checkpoint}/first-epoch.json",
        lambda: next_free_epoch(spark, output),
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        epoch = first_epoch + batch_id
        write_epoch(batch_df, output, epoch)
        log_top_rows(
            log,
            f"Largest counts of epoch {epoch}",
            batch_df,
            "edit_count",
            PREVIEW_ROWS,
        )

    records = source.read_from(starting_position, settings.checkpoint)
    return for_each_epoch(
        live_counts(records, max_lead_seconds), publish_batch, settings
    )


def speed_layer_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer over the whole retained stream and return the final counts."""
    scratch_dir = new_scratch_path(spark, "speed")
    source = replay.replay_single_batch(spark, data_dir, STREAM_RECORDS)
    run_speed_layer(
        source,
        f"{scratch_dir}/epochs",
        StreamSettings(f"{scratch_dir}/checkpoint"),
        "earliest",
    )
    return get_latest_counts(read_epochs(spark, f"{scratch_dir}/epochs"))


def speed_layer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer with a restart before the stream's last hour and return the final counts.

    Open windows resume from the checkpoint; late records for closed windows are dropped.
    """
    scratch_dir = new_scratch_path(spark, "speed")
    settings = StreamSettings(f"{scratch_dir}/checkpoint")
    for source in replay.replay_in_two_batches(STREAM_RECORDS.read(spark, data_dir)):
        run_speed_layer(source, f"{scratch_dir}/epochs", settings, "earliest")
    return get_latest_counts(read_epochs(spark, f"{scratch_dir}/epochs"))


def speed_layer_start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the speed layer one hour before the end of the stream and return the final counts.

    The backlog is skipped, so windows that began before the job started are marked `partial`.
    """
    scratch_dir = new_scratch_path(spark, "speed")
    records = STREAM_RECORDS.read(spark, data_dir)
    start_time = replay.last_hour_start(records)
    for source in replay.replay_in_two_batches(records, cut=start_time):
        run_speed_layer(
            source, f"{scratch_dir}/epochs", StreamSettings(f"{scratch_dir}/checkpoint")
        )
    counts = get_latest_counts(read_epochs(spark, f"{scratch_dir}/epochs"))
    return counts.withColumn(
        "partial", F.col("window_start") < timestamp_literal(start_time)
    )


def speed_layer_live_service(
    spark: SparkSession, data_dir: str, trigger_seconds: int = 1
) -> DataFrame:
    """Replay the retained stream through the running, supervised service and return all epochs.

    The backlog, the last hour and the last five minutes are each delivered once the service has
    caught up, and it exits when all are processed. The replay triggers every `trigger_seconds`
    rather than waiting a minute per micro-batch as `editpulse speed` does.
    """
    scratch_dir = new_scratch_path(spark, "speed")
    records = STREAM_RECORDS.read(spark, data_dir)
    stream_end = get_time_range(records).last_minute
    batches = replay.replay_by_event_time(
        records, [stream_end - HOUR, stream_end - WINDOW_SECONDS]
    )
    source = next(batches)
    settings = StreamSettings(
        f"{scratch_dir}/checkpoint",
        trigger_seconds,
        expect_more=lambda: bool(next(batches, None)),
    )
    run_with_restarts(
        lambda: run_speed_layer(source, f"{scratch_dir}/epochs", settings, "earliest"),
        max_restarts=2,
    )
    epochs = read_epochs(spark, f"{scratch_dir}/epochs")
    return epochs.select("epoch", "window_start", "window_end", "wiki", "edit_count")
