"""Up-to-date totals that use the batch view before its cutoff and the stream from then on.

Records are split by arrival time, so each one is counted by exactly one layer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import HOUR, timestamp_literal
from editpulse.operators.joins import merge_counts
from editpulse.operators.spans import get_time_range
from editpulse.sources.payloads import decode
from editpulse.sources.tables import EDITS, STREAM_RECORDS
from editpulse.sources.typed_history import filter_by_arrival_time
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path


def batch_view(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of edit counts per wiki. Its cutoff is committed with the data."""
    return VersionedTable(
        spark, path, "wiki string, batch_edits bigint", keys=("wiki",)
    )


def store_batch_view(view: VersionedTable, edits: DataFrame, cutoff: int) -> None:
    """Overwrite `view` with per-wiki counts of edits that arrived before `cutoff` (Unix time)."""
    before_cutoff = filter_by_arrival_time(edits, end=cutoff)
    view.replace(
        before_cutoff.groupBy("wiki").agg(F.count("*").alias("batch_edits")),
        cutoff=cutoff,
    )


def current_totals(view: VersionedTable, records: DataFrame) -> DataFrame:
    """Return the stored counts plus the stream records that arrived since the view's cutoff."""
    commit = view.last_commit()
    cutoff = timestamp_literal(commit.notes.get("cutoff", 0))
    new_edits = decode(records.filter(F.col("arrived_at") >= cutoff), "wiki")
    totals = merge_counts(
        ["wiki"],
        view.read(commit),
        new_edits.select("wiki", F.lit(1).alias("speed_edits")),
    )
    return totals.withColumns(
        {"total_edits": F.col("batch_edits") + F.col("speed_edits"), "cutoff": cutoff}
    )


def batch_speed_cutover_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per wiki, with the batch cutoff at the start of the stream's latest hour."""
    records = STREAM_RECORDS.read(spark, data_dir)
    view = batch_view(spark, new_scratch_path(spark, "batch-view"))
    store_batch_view(
        view,
        EDITS.read(spark, data_dir),
        get_time_range(records).last_second // HOUR * HOUR,
    )
    return current_totals(view, records)
