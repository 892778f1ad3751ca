"""Find feed events that ingestion failed to publish, and whether a replay recovered them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import is_non_empty
from editpulse.operators.ordering import (
    with_range_slices,
    max_aggregate,
    with_preceding_aggregates,
)
from editpulse.schemas import project_edit_schema
from editpulse.sources.feed import with_event
from editpulse.sources.tables import FEED_LINES
from editpulse.storage.workspace import materialize

ID_PREFIX = "id:"


def parse_feed_messages(lines: DataFrame) -> DataFrame:
    """Group each connection's consecutive non-empty lines into messages.

    `message_id` comes from the last `id:` line and `received_at` from the earliest line.
    `published_at` is null if no line contains an event.
    """
    line = F.col("line")
    message_id = F.trim(F.substr(line, F.lit(len(ID_PREFIX) + 1)))
    # Materialized without the raw text, so sampling for the sort does not reparse the lines.
    line_metadata = with_event(lines, project_edit_schema(["bot"])).select(
        "connection_id",
        "line_id",
        "received_at",
        (line == "").alias("is_empty"),
        F.when(line.startswith(ID_PREFIX), message_id).alias("message_id"),
        F.when(F.col("event").isNotNull(), F.col("received_at")).alias("published_at"),
    )
    sliced = with_range_slices(
        materialize(line_metadata, "noted-lines"), ["connection_id", "line_id"]
    )
    last_empty_line = max_aggregate(F.when(F.col("is_empty"), F.col("line_id")))
    id_line = F.when(F.col("message_id").isNotNull(), F.col("line_id"))
    return (
        with_preceding_aggregates(
            sliced, ["connection_id"], ["line_id"], opened_after=last_empty_line
        )
        .filter(~F.col("is_empty"))
        .groupBy("connection_id", "opened_after")
        .agg(
            F.max_by("message_id", id_line).alias("message_id"),
            F.min("received_at").alias("received_at"),
            F.min("published_at").alias("published_at"),
        )
        .drop("opened_after")
    )


def find_lost_events(lines: DataFrame) -> DataFrame:
    """Return message ids that failed at least once, marked `recovered` if any copy was published."""
    is_unpublished = F.col("published_at").isNull()
    messages_by_id = (
        parse_feed_messages(lines)
        .filter(is_non_empty("message_id"))
        .groupBy("message_id")
    )
    events = messages_by_id.agg(
        F.count("*").alias("messages"),
        F.count_if(is_unpublished).alias("failures"),
        F.min(F.when(is_unpublished, F.col("received_at"))).alias("first_failed_at"),
        F.min("published_at").alias("published_at"),
    )
    status = F.when(is_unpublished, "lost").otherwise("recovered")
    return events.filter(F.col("failures") > 0).withColumn("status", status)


def feed_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncated or malformed events in the retained feed by message id."""
    return find_lost_events(FEED_LINES.read(spark, data_dir))
