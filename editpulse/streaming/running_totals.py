"""Maintain all-time edit counts by wiki, type and bot flag from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.sources import replay
from editpulse.sources.payloads import decode
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, for_each_epoch

GROUP_KEYS = ("wiki", "type", "bot")


def totals_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the running totals table."""
    schema = "wiki string, type string, bot boolean, total_edits bigint, last_arrived_at timestamp"
    return VersionedTable(spark, path, schema, keys=GROUP_KEYS)


def keep_totals(
    records: DataFrame, totals: VersionedTable, settings: StreamSettings
) -> None:
    """Count every record exactly once, including late and malformed records.

    Upserts cumulative totals rather than increments, so replaying a micro-batch is idempotent.
    """
    grouped = decode(records, *GROUP_KEYS).groupBy(*GROUP_KEYS)
    running_totals = grouped.agg(
        F.count("*").alias("total_edits"), F.max("arrived_at").alias("last_arrived_at")
    )
    totals.claim(settings.checkpoint)
    for_each_epoch(running_totals, totals.upsert, settings)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained stream with one restart and return the stored totals."""
    scratch_dir = new_scratch_path(spark, "totals")
    totals = totals_table(spark, f"{scratch_dir}/totals")
    for source in replay.replay_in_two_batches(STREAM_RECORDS.read(spark, data_dir)):
        keep_totals(source.read(), totals, StreamSettings(f"{scratch_dir}/checkpoint"))
    return totals.read()
