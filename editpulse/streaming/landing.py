"""Land the keyed stream in the date-partitioned raw history."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import arrival_date
from editpulse.operators.joins import merge_counts
from editpulse.schemas import STREAM_RECORD_SCHEMA
from editpulse.sources import replay
from editpulse.sources.payloads import payload_text
from editpulse.sources.raw_history import (
    DATE_PARTITION_COLUMNS,
    date_partition_values,
    read_lines,
)
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.storage.parquet import read_table
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, run_writers

# Compaction reads each raw file whole, so cap files at a few tens of megabytes.
MAX_LINES_PER_FILE = 100_000


def _is_valid_text_line() -> Column:
    text = payload_text()
    has_line_break = text.contains("\n") | text.contains("\r")
    return (F.length("data") > 0) & F.is_valid_utf8(text) & ~has_line_break


def land_records(
    records: DataFrame, history: str, set_aside: str, settings: StreamSettings
) -> Counter:
    """Append each raw payload to `history` as one line, partitioned by UTC arrival date.

    Payloads that are not valid text lines are quarantined as Parquet in `set_aside`, with their
    full envelope. Both sinks are exactly-once. Returns the `landed` and `set_aside` counts.
    """
    lines = (
        records.filter(_is_valid_text_line())
        .observe("lines", F.count("*").alias("landed"))
        .select(payload_text().alias("value"), *date_partition_values(arrival_date()))
    )
    quarantined = records.filter(~_is_valid_text_line()).observe(
        "others", F.count("*").alias("set_aside")
    )
    history_writer = lines.writeStream.partitionBy(*DATE_PARTITION_COLUMNS).format(
        "text"
    )
    writers = {
        "history": history_writer.options(
            path=history, maxRecordsPerFile=MAX_LINES_PER_FILE
        ),
        "set-aside": quarantined.writeStream.format("parquet").option(
            "path", set_aside
        ),
    }
    return run_writers(records.sparkSession, writers, settings)


def landing_report(spark: SparkSession, history: str, set_aside: str) -> DataFrame:
    """Count lines, payload bytes and quarantined records per arrival date from the output files."""
    file_counts = (
        read_lines(spark, history)
        .groupBy(*DATE_PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size")
        .agg(F.count("*").alias("records"))
    )
    landed = file_counts.select(
        *DATE_PARTITION_COLUMNS,
        "records",
        (F.col("file_size") - F.col("records")).alias("payload_bytes"),
    )
    quarantined = read_table(spark, set_aside, STREAM_RECORD_SCHEMA).select(
        *[part.cast("int") for part in date_partition_values(arrival_date())],
        F.lit(1).alias("set_aside"),
    )
    return merge_counts(DATE_PARTITION_COLUMNS, landed, quarantined)


def land_stream_to_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the retained stream and return statistics for each date partition."""
    scratch_dir = new_scratch_path(spark, "landing")
    history_path = f"{scratch_dir}/history"
    quarantine_path = f"{scratch_dir}/set-aside"
    records = replay.replay_single_batch(spark, data_dir, STREAM_RECORDS).read()
    land_records(
        records,
        history_path,
        quarantine_path,
        StreamSettings(f"{scratch_dir}/checkpoint"),
    )
    return landing_report(spark, history_path, quarantine_path)
