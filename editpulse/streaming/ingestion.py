"""Ingest event feed lines and publish them to the stream as keyed edit records."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import partition_key
from editpulse.schemas import EDIT_FIELDS, EDIT_RECORD_SCHEMA, STREAM_RECORD_SCHEMA
from editpulse.sources import replay
from editpulse.sources.feed import fields_or_defaults, is_data_line, with_event
from editpulse.sources.payloads import decode, payload_text
from editpulse.sources.tables import FEED_LINES
from editpulse.storage.parquet import read_table
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, append_to_parquet, run_writers

log = logging.getLogger(__name__)

SHARDS = 8


def to_stream_records(
    lines: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each feed event to a stream record with its eight edit fields as a JSON payload.

    Data lines that are not JSON objects are skipped; each micro-batch logs a count and a sample.
    `passthrough_cols` from `lines` are appended so a record can be traced to its source line.
    """
    parsed = with_event(lines.filter(is_data_line()), EDIT_RECORD_SCHEMA).observe(
        "ingestion",
        F.count("event").alias("published"),
        F.count_if(F.col("event").isNull()).alias("rejected"),
        F.max(F.when(F.col("event").isNull(), F.col("line"))).alias("rejected_example"),
    )
    edits = parsed.filter(F.col("event").isNotNull()).select(
        "line_id", "received_at", *passthrough_cols, *fields_or_defaults(EDIT_FIELDS)
    )
    payload = F.to_json(F.struct(*EDIT_FIELDS), {"ignoreNullFields": "false"})
    shard = F.pmod(F.xxhash64(partition_key()), F.lit(SHARDS))
    return edits.select(
        F.col("line_id").alias("sequence_number"),
        F.concat(F.lit("shard-"), shard).alias("shard"),
        partition_key().alias("partition_key"),
        F.col("received_at").alias("arrived_at"),
        payload.cast("binary").alias("data"),
        *passthrough_cols,
    )


def publish_feed(
    lines: DataFrame,
    sink: str,
    settings: StreamSettings,
    kafka_options: Mapping[str, str] | None = None,
    passthrough_cols: Sequence[str] = (),
) -> Counter:
    """Publish a stream of feed lines and return the `published` and `rejected` counts.

    By default, `sink` is a directory and records are written exactly once, with `passthrough_cols`.
    If `kafka_options` is given, `sink` is a Kafka topic and delivery is at least once.
    """
    records = to_stream_records(lines, passthrough_cols)
    if kafka_options is None:
        totals = append_to_parquet(records, sink, settings)
    else:
        messages = records.select(
            F.col("partition_key").alias("key"), F.col("data").alias("value")
        )
        writer = messages.writeStream.format("kafka").options(
            topic=sink, **kafka_options
        )
        totals = run_writers(lines.sparkSession, {"messages": writer}, settings)
    if totals["rejected"]:
        log.warning("Skipped %d data lines that are no JSON object", totals["rejected"])
    log.info("Published %d records", totals["published"])
    return totals


def ingest_feed_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the retained feed and return each record with its partition key and edit fields."""
    scratch_dir = new_scratch_path(spark, "ingestion")
    lines = replay.replay_single_batch(spark, data_dir, FEED_LINES).read()
    publish_feed(
        lines, f"{scratch_dir}/stream", StreamSettings(f"{scratch_dir}/checkpoint")
    )

    published = read_table(spark, f"{scratch_dir}/stream", STREAM_RECORD_SCHEMA)
    decoded = decode(published.withColumn("json", payload_text()), *EDIT_FIELDS)
    return decoded.select(
        F.col("sequence_number").alias("line_id"),
        "partition_key",
        *EDIT_FIELDS,
        F.col("json").alias("data"),
    )
