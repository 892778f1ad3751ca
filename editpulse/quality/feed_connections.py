"""Ingestion outcomes of feed lines, aggregated by connection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from editpulse.schemas import struct_of
from editpulse.sources.feed import is_data_line, with_event
from editpulse.sources.tables import FEED_LINES
from editpulse.storage.parquet import replace_table
from editpulse.storage.workspace import materialize, new_scratch_path

OUTCOMES = ("ignored", "rejected", "published")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ingestion `outcome` and `event_id`; `line` is null unless it was rejected."""
    outcome = (
        F.when(F.col("event").isNotNull(), "published")
        .when(is_data_line(), "rejected")
        .otherwise("ignored")
    )
    return with_event(lines, struct_of(meta=struct_of(id=StringType()))).select(
        "line_id",
        "connection_id",
        "received_at",
        F.when(outcome == "rejected", F.col("line")).alias("line"),
        outcome.alias("outcome"),
        F.col("event.meta.id").alias("event_id"),
    )


def connection_report(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count each connection's lines by outcome, along with its replayed events.

    Overwrites `quarantine_path` with the unmodified rejected lines.
    """
    classified = materialize(classify_lines(lines), "classified-lines")
    rejected = classified.filter(F.col("outcome") == "rejected").drop(
        "outcome", "event_id"
    )
    replace_table(rejected.hint("rebalance"), quarantine_path)

    connection_stats = classified.groupBy("connection_id").agg(
        F.min("received_at").alias("opened_at"),
        F.max("received_at").alias("closed_at"),
        F.count("*").alias("lines"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ],
        F.count("event_id").alias("identified"),
    )
    # Every occurrence of an event id after the first is a replay. Counting first occurrences
    # needs only an aggregation, regardless of how many duplicates an event has.
    first_seen_counts = (
        classified.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct("received_at", "line_id", "connection_id")).alias("first"))
        .groupBy("first.connection_id")
        .agg(F.count("*").alias("firsts"))
    )
    return (
        connection_stats.join(first_seen_counts, "connection_id", "left")
        .withColumn("replayed", F.col("identified") - F.zeroifnull("firsts"))
        .drop("identified", "firsts")
    )


def feed_connection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion outcomes per connection for the retained feed."""
    return connection_report(
        FEED_LINES.read(spark, data_dir), new_scratch_path(spark, "rejected-lines")
    )
