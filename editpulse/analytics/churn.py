"""Bytes added and removed per page, to distinguish content growth from edit activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, VariantType

from editpulse.functions.raw_filters import may_contain_word
from editpulse.operators.json_objects import VARIANT_SETTINGS, variant_string_or_null
from editpulse.schemas import PAGE_KEYS, struct_of
from editpulse.session import overridden
from editpulse.sources.feed import parse_feed_events
from editpulse.sources.tables import FEED_LINES
from editpulse.storage.workspace import materialize

_SIZED_EVENT = struct_of(
    meta=struct_of(id=VariantType()),
    wiki=VariantType(),
    title=VariantType(),
    bot=BooleanType(),
    length=struct_of(old=VariantType(), new=VariantType()),
)


def _parse_size(value: Column) -> Column:
    """Parse a JSON integer from 0 to 2^31 - 1, returning null for any other value."""
    size = F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))
    return F.when(size >= 0, size.cast("bigint"))


def parse_size_changes(lines: DataFrame) -> DataFrame:
    """Return the page key, `bot` and size `difference` of each event with valid page sizes.

    A missing old size indicates a new page. Replayed events are deduplicated to the first received.
    """
    raw_old = F.col("event.length.old")
    raw_new = F.col("event.length.new")
    old_size = F.when(raw_old.isNull() | F.is_variant_null(raw_old), 0).otherwise(
        _parse_size(raw_old)
    )
    events = parse_feed_events(
        lines.filter(may_contain_word(F.col("line"), "length")), _SIZED_EVENT
    )
    changes = events.select(
        "received_at",
        "line_id",
        variant_string_or_null(F.col("event.meta.id")).alias("event_id"),
        *[
            variant_string_or_null(F.col("event")[name]).alias(name)
            for name in PAGE_KEYS
        ],
        "event.bot",
        (_parse_size(raw_new) - old_size).alias("difference"),
    ).dropna(subset=[*PAGE_KEYS, "difference"])

    fallback_key = F.when(F.col("event_id").isNull(), F.col("line_id"))
    first_record = F.min(
        F.struct("received_at", "line_id", *PAGE_KEYS, "bot", "difference")
    ).alias("first")
    deduplicated = (
        changes.groupBy("event_id", fallback_key).agg(first_record).select("first.*")
    )
    return deduplicated.drop("received_at", "line_id")


def size_churn(lines: DataFrame) -> DataFrame:
    """Compute each page's change count, bytes added and removed, net bytes and bot churn."""
    size_delta = F.col("difference")
    changes_by_page = parse_size_changes(lines).groupBy(*PAGE_KEYS)
    churn = changes_by_page.agg(
        F.count("*").alias("changes"),
        F.sum(F.greatest(size_delta, F.lit(0))).alias("bytes_added"),
        F.sum(F.greatest(-size_delta, F.lit(0))).alias("bytes_removed"),
        F.sum(size_delta).alias("net_bytes"),
        F.sum(F.when(F.col("bot"), F.abs(size_delta)).otherwise(0)).alias("bot_bytes"),
    )
    with overridden(lines.sparkSession, VARIANT_SETTINGS):
        return materialize(churn, "churn")


def page_size_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size churn per page over the retained feed."""
    return size_churn(FEED_LINES.read(spark, data_dir))
