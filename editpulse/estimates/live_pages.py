"""Pages seen in the stream, used as lookup keys for the stored sketches of the edit history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.records import has_page_key
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.payloads import decode


def live_pages(records: DataFrame) -> DataFrame:
    """Return the record count and earliest arrival time for each page in the stream."""
    by_page = decode(records, *PAGE_KEYS).filter(has_page_key()).groupBy(*PAGE_KEYS)
    return by_page.agg(
        F.count("*").alias("live_edits"), F.min("arrived_at").alias("first_arrived_at")
    )
