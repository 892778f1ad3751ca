"""Track the latest state of each page from an out-of-order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import has_page_key
from editpulse.schemas import PAGE_KEYS
from editpulse.sources import replay
from editpulse.sources.payloads import decode_with_event_time
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, for_each_epoch


def page_state_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the page state table, with one row per page."""
    schema = (
        "wiki string, title string, first_edit timestamp, last_edit timestamp, last_user string, "
        "last_type string, last_sequence_number bigint, edit_count bigint"
    )
    return VersionedTable(spark, path, schema, keys=PAGE_KEYS)


def page_states(records: DataFrame) -> DataFrame:
    """Return each page's first and latest edit by event time, regardless of arrival order."""
    edit_struct = F.struct(
        F.col("event_time").alias("last_edit"),
        F.col("sequence_number").alias("last_sequence_number"),
        F.col("user").alias("last_user"),
        F.col("type").alias("last_type"),
    )
    edits_by_page = (
        decode_with_event_time(records, *PAGE_KEYS, "user", "type")
        .filter(has_page_key())
        .groupBy(*PAGE_KEYS)
    )
    states = edits_by_page.agg(
        F.min("event_time").alias("first_edit"),
        F.max(edit_struct).alias("latest"),
        F.count("*").alias("edit_count"),
    )
    return states.select(*PAGE_KEYS, "first_edit", "latest.*", "edit_count")


def keep_page_states(
    records: DataFrame, pages: VersionedTable, settings: StreamSettings
) -> None:
    """Upsert each micro-batch's updated pages. With no watermark, late data is never dropped."""
    pages.claim(settings.checkpoint)
    for_each_epoch(page_states(records), pages.upsert, settings)


def stream_page_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained stream with one restart and return the stored page states."""
    scratch_dir = new_scratch_path(spark, "pages")
    pages = page_state_table(spark, f"{scratch_dir}/pages")
    for source in replay.replay_in_two_batches(STREAM_RECORDS.read(spark, data_dir)):
        keep_page_states(
            source.read(), pages, StreamSettings(f"{scratch_dir}/checkpoint")
        )
    return pages.read()
