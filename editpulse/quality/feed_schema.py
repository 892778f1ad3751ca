"""Profile the feed's observed schema to detect drift from the fixed edit record schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from editpulse.operators.json_objects import with_json_object
from editpulse.schemas import EDIT_FIELDS
from editpulse.sources.feed import event_text, is_data_line
from editpulse.sources.tables import FEED_LINES
from editpulse.storage.workspace import materialize

# In a map of strings, the JSON string "5" and the number 5 are indistinguishable. Prefixing every
# string literal with a marker before parsing preserves the distinction.
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+")'
_STRING_MARKER = "#"


def _json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("float")
    )


def _deduplicate_keys(event: Column) -> Column:
    keys = F.map_keys(event)
    entries = F.map_entries(event)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count events per top-level field and JSON type, with first and last seen times.

    `kept` indicates whether ingestion retains the field; `share` is the fraction of all events.
    """
    marked_json = F.regexp_replace(
        event_text(), _STRING_LITERAL, f'"{_STRING_MARKER}$1'
    )
    schema = MapType(StringType(), StringType())
    events = with_json_object(
        lines.filter(is_data_line()), "event", marked_json, schema
    )
    entries = events.filter(F.col("event").isNotNull()).select(
        "received_at",
        F.posexplode_outer(_deduplicate_keys(F.col("event"))).alias("index", "entry"),
    )
    field = F.substr("entry.key", F.lit(len(_STRING_MARKER) + 1))
    field_stats = entries.groupBy(
        field.alias("field"), _json_type(F.col("entry.value")).alias("kind")
    ).agg(
        F.count("*").alias("events"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        # Each event, even an empty one, has exactly one first row, so these sum to the event count.
        F.count_if(F.zeroifnull("index") == 0).alias("leading"),
    )
    field_stats = materialize(field_stats, "field-kinds")
    return field_stats.filter(F.col("field").isNotNull()).select(
        "field",
        "kind",
        "events",
        (F.col("events") / field_stats.agg(F.sum("leading")).scalar()).alias("share"),
        "first_seen",
        "last_seen",
        F.col("field").isin(*EDIT_FIELDS).alias("kept"),
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the retained feed to reveal added fields, dropped fields and type mismatches."""
    return profile_fields(FEED_LINES.read(spark, data_dir))
