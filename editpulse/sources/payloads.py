"""Decode the keyed stream's binary payloads into edit records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import LATENESS_SECONDS, event_time, has_event_time
from editpulse.operators.json_objects import with_json_object
from editpulse.schemas import EDIT_FIELDS, project_edit_schema
from editpulse.sources.tables import STREAM_RECORDS


def payload_text() -> Column:
    """Cast a stream record's payload to a string without validating UTF-8."""
    return F.col("data").cast("string")


def decode(records: DataFrame, *fields: str) -> DataFrame:
    """Replace `data` with a `readable` flag and the requested edit fields, keeping every record.

    A payload is readable if it is a UTF-8 JSON object; otherwise all its fields are null. Missing
    fields and type mismatches also yield null. Supports both streaming and batch DataFrames.
    """
    text = F.try_validate_utf8(payload_text())
    parsed = with_json_object(records, "record", text, project_edit_schema(fields))
    envelope_columns = [name for name in records.columns if name != "data"]
    return parsed.select(
        *envelope_columns, F.col("record").isNotNull().alias("readable"), "record.*"
    )


def decode_with_event_time(records: DataFrame, *fields: str) -> DataFrame:
    """Decode records with `timestamp` and `event_time`, dropping those with no valid event time."""
    decoded = decode(records, *fields, "timestamp")
    return decoded.filter(has_event_time()).withColumn("event_time", event_time())


def with_timestamp(records: DataFrame) -> DataFrame:
    """Add the payload's `timestamp` as a column, preserving the original columns."""
    decoded = decode(records.withColumn("payload", F.col("data")), "timestamp")
    return decoded.withColumnRenamed("payload", "data").select(
        *records.columns, "timestamp"
    )


def is_future_dated(max_lead_seconds: int) -> Column:
    """Check whether event time exceeds arrival time by more than `max_lead_seconds`; never null.

    A single future-dated record would advance the watermark and make all valid records late.
    """
    lead_seconds = F.unix_seconds(event_time()) - F.unix_seconds("arrived_at")
    return F.coalesce(lead_seconds > max_lead_seconds, F.lit(False))


def apply_watermark(edits: DataFrame) -> DataFrame:
    """Apply a 30-second event-time watermark to allow for late data before state is evicted."""
    return edits.withWatermark("event_time", f"{LATENESS_SECONDS} seconds")


def stream_decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all stream records into typed edits with event times, keeping unreadable records."""
    decoded = decode(STREAM_RECORDS.read(spark, data_dir), *EDIT_FIELDS)
    return decoded.select(
        "sequence_number", "readable", *EDIT_FIELDS, event_time().alias("event_time")
    )
