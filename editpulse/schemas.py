"""Schemas of the edit record at each pipeline stage, from feed to dashboard."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The eight fields of an edit record; `timestamp` is its event time in epoch seconds.
EDIT_RECORD_SCHEMA = struct_of(
    title=StringType(),
    wiki=StringType(),
    user=StringType(),
    bot=BooleanType(),
    type=StringType(),
    namespace=IntegerType(),
    timestamp=LongType(),
    server_name=StringType(),
)
EDIT_FIELDS = tuple(EDIT_RECORD_SCHEMA.fieldNames())

# Default values that ingestion publishes for fields missing from the feed.
EDIT_DEFAULTS = {
    "title": "",
    "wiki": "",
    "user": "",
    "bot": False,
    "type": "",
    "namespace": -1,
    "timestamp": 0,
    "server_name": "",
}

# Composite key of a page: the same title may exist on many wikis.
PAGE_KEYS = ("wiki", "title")

FEED_LINE_SCHEMA = struct_of(
    line_id=LongType(),
    connection_id=LongType(),
    received_at=TimestampType(),
    line=StringType(),
)

STREAM_RECORD_SCHEMA = struct_of(
    sequence_number=LongType(),
    shard=StringType(),
    partition_key=StringType(),
    arrived_at=TimestampType(),
    data=BinaryType(),
)

RAW_FILE_SCHEMA = struct_of(
    file_path=StringType(), delivered_at=TimestampType(), body=StringType()
)

HISTORY_ROW_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        *EDIT_RECORD_SCHEMA,
        StructField("arrived_at", TimestampType()),
    ]
)

EPOCH_ROW_SCHEMA = struct_of(
    file_path=StringType(),
    written_at=TimestampType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    wiki=StringType(),
    edit_count=LongType(),
)


def project_edit_schema(field_names: Iterable[str]) -> StructType:
    """Project the edit record schema to `field_names`, so that a parser can skip other fields."""
    return StructType([EDIT_RECORD_SCHEMA[name] for name in field_names])
