"""Detect edits made by other users shortly after a page is created."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import is_non_empty, has_page_key
from editpulse.functions.times import WINDOW_SECONDS, floor_to
from editpulse.schemas import PAGE_KEYS
from editpulse.sources import replay
from editpulse.sources.payloads import apply_watermark, decode_with_event_time
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.streaming.runner import materialize_stream

# One task processes about 30,000 edits per second, so this is enough buckets for a hot page.
SALT_BUCKETS = 4


def _salted_records_of_type(
    records: DataFrame, edit_type: str, salts: Column
) -> DataFrame:
    """Return records of the given type, replicated once per value in `salts`.

    All record types must advance the watermark, or an idle side of the join would block state
    eviction on the other. Spark would push a filter below the watermark, so non-matching records
    are dropped by exploding a null salt array instead.
    """
    edits = apply_watermark(decode_with_event_time(records, *PAGE_KEYS, "user", "type"))
    is_eligible = has_page_key() & is_non_empty("user") & (F.col("type") == edit_type)
    return edits.withColumn("salt", F.explode(F.when(is_eligible, salts)))


def new_page_followups(
    records: DataFrame, within_seconds: int = WINDOW_SECONDS, salts: int = SALT_BUCKETS
) -> DataFrame:
    """Join each page creation to other users' edits of that page in the next `within_seconds`.

    Either side may arrive first. The time bound lets Spark evict state that can no longer match.
    To mitigate skew, edits are split into time buckets of that length and `salts` salt buckets.
    Creations are much rarer, so they are replicated to every bucket they can match.
    """
    time_bucket = floor_to("timestamp", within_seconds)
    creations = (
        _salted_records_of_type(records, "new", F.lit(list(range(salts))))
        .withColumn(
            "period", F.explode(F.array(time_bucket, time_bucket + within_seconds))
        )
        .select(
            *PAGE_KEYS,
            "period",
            "salt",
            F.col("sequence_number").alias("new_sequence_number"),
            F.col("user").alias("creator"),
            F.col("event_time").alias("created_at"),
        )
    )
    edit_salt = F.pmod(F.hash("sequence_number"), F.lit(salts))
    edits = _salted_records_of_type(records, "edit", F.array(edit_salt)).select(
        *PAGE_KEYS,
        time_bucket.alias("period"),
        "salt",
        F.col("sequence_number").alias("edit_sequence_number"),
        F.col("user").alias("editor"),
        F.col("event_time").alias("edited_at"),
    )

    deadline = F.col("created_at") + F.expr(f"INTERVAL {within_seconds} SECONDS")
    join_conditions = [
        *[
            F.col(f"creation.{key}") == F.col(f"change.{key}")
            for key in (*PAGE_KEYS, "period", "salt")
        ],
        F.col("edited_at").between(F.col("created_at"), deadline),
        F.col("editor") != F.col("creator"),
    ]
    return (
        creations.alias("creation")
        .join(edits.alias("change"), join_conditions)
        .select(
            "new_sequence_number",
            "edit_sequence_number",
            "creation.wiki",
            "creation.title",
            "creator",
            "editor",
            "created_at",
            (F.unix_seconds("edited_at") - F.unix_seconds("created_at")).alias(
                "delay_seconds"
            ),
        )
    )


def stream_new_page_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained stream and return all pairs of page creation and follow-up edit."""
    return materialize_stream(
        new_page_followups(
            replay.replay_single_batch(spark, data_dir, STREAM_RECORDS).read()
        )
    )
