"""Start, monitor and restart streaming queries."""

import logging
import math
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from editpulse.session import batched_listings, overridden, get_unset_settings
from editpulse.storage.parquet import read_table
from editpulse.storage.workspace import new_scratch_path

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Default trigger interval for services: one micro-batch (epoch) per minute.
EPOCH_SECONDS = 60

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
POLL_SECONDS = 0.5
CHANGED_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Attributes:
        checkpoint: Durable checkpoint directory for the job's offsets and state.
        interval_seconds: Processing-time trigger interval for a long-running job. If None, the
            job processes all available data and exits.
        state_partitions: Number of state partitions, fixed for the life of the checkpoint.
            Defaults to `spark.sql.shuffle.partitions` if set, otherwise the number of cores.
        expect_more: Called whenever a job with a processing-time trigger has drained its source.
            The job exits when it returns False. If omitted, the job runs until stopped.
    """

    checkpoint: str
    interval_seconds: int | None = None
    state_partitions: int | None = None
    expect_more: Callable[[], bool] | None = None


def run_writers(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    settings: StreamSettings,
) -> Counter:
    """Run the named writers concurrently until all finish or one fails.

    Logs each micro-batch with its `observe` metrics and returns the totals of the observed counts.
    """
    trigger = (
        {"availableNow": True}
        if settings.interval_seconds is None
        else {"processingTime": f"{settings.interval_seconds} seconds"}
    )
    queries = {}
    try:
        # File listing uses the session's current config, not the config captured at query start.
        with batched_listings(spark):
            with overridden(spark, _query_settings(spark, settings)):
                for name, writer in writers.items():
                    writer = writer.option(
                        "checkpointLocation", f"{settings.checkpoint}/{name}"
                    )
                    queries[name] = writer.trigger(**trigger).start()
            return _monitor_queries(queries, settings)
    finally:
        for query in queries.values():
            query.stop()


def append_to_parquet(rows: DataFrame, path: str, settings: StreamSettings) -> Counter:
    """Append each row of a stream to a Parquet directory exactly once."""
    writer = rows.writeStream.format("parquet").option("path", path)
    return run_writers(rows.sparkSession, {"rows": writer}, settings)


def materialize_stream(rows: DataFrame) -> DataFrame:
    """Process all available input, append the output to a scratch directory and read it back."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "drained")
    append_to_parquet(
        rows, f"{scratch_dir}/rows", StreamSettings(f"{scratch_dir}/checkpoint")
    )
    return read_table(spark, f"{scratch_dir}/rows", rows.schema)


def for_each_epoch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    settings: StreamSettings,
) -> Counter:
    """Call `handler(batch_df, batch_id)` with the updated rows of each non-empty micro-batch.

    The batch is cached so it is computed only once. The last batch is replayed after a failure,
    so `handler` must be idempotent. The returned totals include `changed_rows`.
    """
    row_counts = Counter()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            num_rows = batch_df.count()
            log.info("Epoch %d changed %d rows", batch_id, num_rows)
            if num_rows:
                handler(
                    batch_df.coalesce(math.ceil(num_rows / CHANGED_ROWS_PER_TASK)),
                    batch_id,
                )
            row_counts["changed_rows"] += num_rows
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return (
        run_writers(stream_df.sparkSession, {"changes": writer}, settings) + row_counts
    )


def run_with_restarts(
    job: Callable[[], Result],
    backoff_seconds: float = 10,
    max_restarts: int | None = None,
) -> Result:
    """Run a streaming job, restarting it from its checkpoint on failure.

    Errors that prevent a query from starting are raised immediately.
    """
    restarts = 0
    while True:
        try:
            return job()
        except StreamingQueryException:
            if max_restarts is not None and restarts >= max_restarts:
                raise
            restarts += 1
            log.exception(
                "The stream failed; restart %d in %s seconds", restarts, backoff_seconds
            )
            time.sleep(backoff_seconds)


def _query_settings(spark: SparkSession, settings: StreamSettings) -> dict[str, str]:
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Per-page or per-event state outgrows the heap. Use RocksDB and upload only the changelog.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # The state row count is only a metric, and tracking it costs a read before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Pre-aggregate a high-volume user's records into a few sessions before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    overrides = get_unset_settings(spark, defaults)
    # Without no-data micro-batches, closed windows are not emitted until more data arrives.
    overrides["spark.sql.streaming.noDataMicroBatches.enabled"] = "true"
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    return overrides


def _monitor_queries(
    queries: Mapping[str, StreamingQuery], settings: StreamSettings
) -> Counter:
    totals = Counter()
    last_batch_ids = dict.fromkeys(queries, -1)
    active_queries = dict(queries)
    while active_queries:
        for name, query in list(active_queries.items()):
            if settings.expect_more and query.isActive:
                query.processAllAvailable()
            if query.awaitTermination(POLL_SECONDS):
                del active_queries[name]
            last_batch_ids[name] = _report_progress(
                name, query, last_batch_ids[name], totals
            )
        if settings.expect_more and not settings.expect_more():
            break
    return totals


def _report_progress(
    name: str, query: StreamingQuery, last_batch_id: int, totals: Counter
) -> int:
    """Log batches after `last_batch_id`, add their counts to `totals` and return the latest ID."""
    latest_progress = query.lastProgress
    if latest_progress is None or latest_progress.batchId <= last_batch_id:
        return last_batch_id
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
            observed = {}
            for metrics in progress.observedMetrics.values():
                observed |= metrics.asDict()
            log.info(
                "Epoch %d of %s read %d rows in %d ms %s",
                progress.batchId,
                name,
                progress.numInputRows,
                progress.batchDuration,
                observed or "",
            )
            totals.update(
                {
                    key: value
                    for key, value in observed.items()
                    if isinstance(value, int)
                }
            )
            last_batch_id = progress.batchId
    return last_batch_id
