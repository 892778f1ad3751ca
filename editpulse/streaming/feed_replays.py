"""Deduplicate events that the feed redelivers after a reconnect."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from editpulse.operators.json_objects import VARIANT_SETTINGS, variant_string_or_null
from editpulse.schemas import PAGE_KEYS, project_edit_schema, struct_of
from editpulse.session import overridden
from editpulse.sources import replay
from editpulse.sources.feed import parse_feed_events, fields_or_defaults
from editpulse.sources.tables import FEED_LINES
from editpulse.storage.parquet import read_table
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, for_each_epoch

log = logging.getLogger(__name__)

OUTPUT_SCHEMA = (
    "line_id bigint, received_at timestamp, event_id string, wiki string, title string"
)


def deduplicate_events(lines: DataFrame) -> DataFrame:
    """Keep the first event per `meta.id` in a stream of lines, and all events without an ID.

    Duplicates can arrive arbitrarily late, so IDs stay in state for the life of the checkpoint.
    """
    schema = project_edit_schema(PAGE_KEYS).add("meta", struct_of(id=VariantType()))
    events = parse_feed_events(lines, schema).select(
        "line_id",
        "received_at",
        variant_string_or_null(F.col("event.meta.id")).alias("event_id"),
        *fields_or_defaults(PAGE_KEYS),
    )
    fallback_key = F.when(F.col("event_id").isNull(), F.col("line_id")).alias(
        "own_line"
    )
    # `dropDuplicates` would keep an arbitrary row within an epoch and shuffle all duplicates of an
    # event to one task. Aggregating keeps the earliest row and allows map-side partial aggregation.
    # Each epoch has its own timestamp, so an ID is new if all its rows share the same `epoch_time`.
    first_seen = (
        events.observe("feed", F.count("*").alias("events"))
        .withColumn("epoch_time", F.current_timestamp())
        .groupBy("event_id", fallback_key)
        .agg(
            F.min(F.struct("received_at", "line_id", *PAGE_KEYS)).alias("first"),
            (F.min("epoch_time") == F.max("epoch_time")).alias("is_new"),
        )
    )
    return first_seen.filter("is_new").select(
        "first.line_id", "first.received_at", "event_id", "first.wiki", "first.title"
    )


def drop_replays(lines: DataFrame, output_path: str, settings: StreamSettings) -> int:
    """Write deduplicated events, partitioned by epoch, and return the number of duplicates dropped."""

    def write_batch(events: DataFrame, epoch: int) -> None:
        events.write.parquet(f"{output_path}/epoch={epoch}", mode="overwrite")

    with overridden(lines.sparkSession, VARIANT_SETTINGS):
        metrics = for_each_epoch(deduplicate_events(lines), write_batch, settings)
    duplicate_count = metrics["events"] - metrics["changed_rows"]
    log.info(
        "Passed %d events and dropped %d copies",
        metrics["changed_rows"],
        duplicate_count,
    )
    return duplicate_count


def stream_feed_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed and return its events, deduplicated across a restart."""
    scratch_dir = new_scratch_path(spark, "feed-replays")
    for source in replay.replay_in_two_batches(
        FEED_LINES.read(spark, data_dir), "received_at"
    ):
        drop_replays(
            source.read(),
            f"{scratch_dir}/events",
            StreamSettings(f"{scratch_dir}/checkpoint"),
        )
    return read_table(spark, f"{scratch_dir}/events", OUTPUT_SCHEMA)
