"""Write the keyed stream to the typed history so downstream jobs need not re-parse JSON."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import arrival_date
from editpulse.schemas import EDIT_FIELDS
from editpulse.sources import replay
from editpulse.sources.payloads import decode
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.sources.typed_history import read_history
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, run_writers


def record_history(
    records: DataFrame, history: str, settings: StreamSettings
) -> Counter:
    """Append each record exactly once to the typed history, partitioned by UTC arrival date.

    Malformed payloads are written with all edit fields null, so row counts still reconcile with
    the stream. Returns the `recorded` count and how many of those records were `unreadable`.
    """
    decoded = decode(records, *EDIT_FIELDS).observe(
        "history",
        F.count("*").alias("recorded"),
        F.count_if(~F.col("readable")).alias("unreadable"),
    )
    rows = decoded.select(
        F.col("sequence_number").alias("record_id"),
        *EDIT_FIELDS,
        "arrived_at",
        arrival_date().alias("arrival_date"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("arrival_date")
        .option("path", history)
    )
    return run_writers(records.sparkSession, {"history": writer}, settings)


def stream_to_typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retained stream to a typed history and return the written rows."""
    scratch_dir = new_scratch_path(spark, "recording")
    records = replay.replay_single_batch(spark, data_dir, STREAM_RECORDS).read()
    record_history(
        records, f"{scratch_dir}/history", StreamSettings(f"{scratch_dir}/checkpoint")
    )
    return read_history(spark, f"{scratch_dir}/history").drop("arrival_date")
