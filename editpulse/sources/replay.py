"""Replay a stored table through a streaming job, for backfills and restart testing.

Rows are passed to the job unchanged; this module only controls how they are batched.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import HOUR, timestamp_literal
from editpulse.operators.spans import get_time_range
from editpulse.sources.payloads import with_timestamp
from editpulse.sources.stream import StreamSource
from editpulse.sources.tables import Table
from editpulse.storage import files
from editpulse.storage.workspace import new_scratch_path


def replay_single_batch(
    spark: SparkSession, data_dir: str, table: Table
) -> StreamSource:
    """Return a stream source that reads a table in place as a single batch."""
    path = f"{data_dir}/{table.file_name}"
    if files.is_folder(spark, path):
        return StreamSource(spark, path, schema=table.schema)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # The file stream source requires a folder or a glob, so express a single file as a glob.
    return StreamSource(spark, f"{data_dir}/{{{table.file_name}}}", schema=table.schema)


def last_hour_start(rows: DataFrame, time_column: str = "arrived_at") -> int:
    """Return the latest row's minute minus one hour, in epoch seconds."""
    return get_time_range(rows, time_column).last_minute - HOUR


def replay_batches(batches: Iterable[DataFrame]) -> Iterator[StreamSource]:
    """Atomically append each batch to the same stream, yielding its source after each append."""
    scratch_dir = None
    for index, batch in enumerate(batches):
        spark = batch.sparkSession
        scratch_dir = scratch_dir or new_scratch_path(spark, "deliveries")
        batch.write.parquet(f"{scratch_dir}/draft-{index}")
        files.atomic_rename(
            spark, f"{scratch_dir}/draft-{index}", f"{scratch_dir}/delivery-{index}"
        )
        yield StreamSource(spark, f"{scratch_dir}/delivery-*", schema=batch.schema)


def replay_by_event_time(
    records: DataFrame, cutoffs: list[int]
) -> Iterator[StreamSource]:
    """Replay records split at ascending event-time `cutoffs` (epoch seconds), so none is late."""
    timestamped = with_timestamp(records)
    batch_index = sum(
        F.zeroifnull((F.col("timestamp") >= cut).cast("int")) for cut in cutoffs
    )
    indices = range(len(cutoffs) + 1)
    return replay_batches(
        timestamped.filter(batch_index == index).drop("timestamp") for index in indices
    )


def replay_in_two_batches(
    rows: DataFrame, time_column: str = "arrived_at", cut: int | None = None
) -> Iterator[StreamSource]:
    """Yield the same stream twice: first with the rows before `cut`, then with the rest appended.

    `cut` is in epoch seconds. By default, the second batch contains the table's last hour.
    """
    is_before_cutoff = F.col(time_column) < timestamp_literal(
        last_hour_start(rows, time_column) if cut is None else cut
    )
    return replay_batches(
        [rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)]
    )
