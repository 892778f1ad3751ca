"""Edit war detection: pages where two editors repeatedly overwrite each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import is_human_edit, has_page_key
from editpulse.functions.times import WINDOW_SECONDS, has_event_time
from editpulse.operators.ordering import with_neighbours
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS


def disputed_pages(
    edits: DataFrame, min_comebacks: int = 3, max_gap_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find pairs of human editors who repeatedly alternate edits on the same page.

    `comebacks` counts sequences of three consecutive edits by A, B and A, where the last edit is
    at most `max_gap_seconds` after B's.
    """
    human_edits = edits.filter(
        has_page_key() & is_human_edit() & has_event_time() & (F.col("type") == "edit")
    )
    records = human_edits.select(*PAGE_KEYS, "timestamp", "record_id", "user")
    overwritten_edits = with_neighbours(
        records, PAGE_KEYS, ["timestamp", "record_id"]
    ).filter(
        (F.col("next.user") == F.col("previous.user"))
        & (F.col("next.user") != F.col("user"))
        & (F.col("next.timestamp") - F.col("timestamp") <= max_gap_seconds)
    )
    editor_pairs = overwritten_edits.groupBy(
        *PAGE_KEYS,
        F.least("user", "next.user").alias("user_a"),
        F.greatest("user", "next.user").alias("user_b"),
    )
    return editor_pairs.agg(
        F.count("*").alias("comebacks"),
        F.timestamp_seconds(F.min("next.timestamp")).alias("first_at"),
        F.timestamp_seconds(F.max("next.timestamp")).alias("last_at"),
    ).filter(F.col("comebacks") >= min_comebacks)


def back_and_forth_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page and editor pair with at least three A-B-A sequences in the edit history."""
    return disputed_pages(EDITS.read(spark, data_dir))
