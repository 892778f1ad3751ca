"""Read and parse the server-sent events (SSE) feed, where lines starting with `data:` hold events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from editpulse.operators.json_objects import with_json_object
from editpulse.schemas import EDIT_DEFAULTS, FEED_LINE_SCHEMA
from editpulse.session import batched_listings

DATA_PREFIX = "data:"
WHITESPACE = " \t\n\v\f\r"


def is_data_line() -> Column:
    """Check whether the line starts with the `data:` prefix."""
    return F.col("line").startswith(DATA_PREFIX)


def event_text() -> Column:
    """Extract the trimmed payload of a data line, or null for any other line."""
    payload = F.substr("line", F.lit(len(DATA_PREFIX) + 1))
    return F.when(is_data_line(), F.btrim(payload, F.lit(WHITESPACE)))


def with_event(lines: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Add `event`: the line's JSON object parsed with `schema`, or null if there is none."""
    return with_json_object(lines, "event", event_text(), schema)


def parse_feed_events(lines: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Parse data lines into an `event` column and drop lines without a valid event."""
    return with_event(lines.filter(is_data_line()), schema).filter(
        F.col("event").isNotNull()
    )


def fields_or_defaults(field_names: Sequence[str]) -> list[Column]:
    """Extract edit fields from `event`, defaulting missing keys but preserving explicit nulls."""

    def extract_field(name: str) -> Column:
        # Listing the keys re-parses the JSON, but only for the few fields that are null.
        is_missing = ~F.array_contains(F.json_object_keys(event_text()), name)
        return F.coalesce(
            F.col("event")[name], F.when(is_missing, EDIT_DEFAULTS[name])
        ).alias(name)

    return [extract_field(name) for name in field_names]


def read_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream feed lines from a folder of Parquet files or raw `text` captures.

    An open connection is captured as a series of small files, each moved into the folder once
    full. The file path encodes the connection ID and the close time in epoch seconds, e.g.
    `connection-7/captured-1792886460.txt`. Without these, a file is treated as its own connection,
    closed at its modification time. Lines from text files also get a per-file `line_number`.
    """
    if file_format != "text":
        return spark.readStream.schema(FEED_LINE_SCHEMA).format(file_format).load(path)

    def extract_path_number(label: str) -> Column:
        number = F.regexp_extract("_metadata.file_path", rf".*\b{label}[=-](-?\d+)", 1)
        return number.try_cast("bigint")

    file_id = F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2)
    closed_at = F.coalesce(
        F.timestamp_seconds(extract_path_number("captured")),
        "_metadata.file_modification_time",
    )
    with batched_listings(spark):
        text_files = spark.readStream.text(
            path, wholetext=True, recursiveFileLookup=True
        )
    lines = text_files.select(
        file_id.alias("file_id"),
        F.coalesce(extract_path_number("connection"), file_id).alias("connection_id"),
        closed_at.alias("received_at"),
        F.posexplode(F.split("value", r"\r\n|\r|\n")).alias("position", "line"),
    )
    return lines.select(
        (F.col("file_id") + F.col("position")).alias("line_id"),
        "connection_id",
        "received_at",
        "line",
        (F.col("position") + 1).cast("bigint").alias("line_number"),
    )
