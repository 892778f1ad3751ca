"""Trending pages relative to their long-term edit rate, cheap enough to query every minute.

The *page view* pre-aggregates the edits that arrived before its cutoff to about one row per page.
A query reads that view plus later arrivals, and gives the same result as a full history scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.analytics.history import to_edit_counts
from editpulse.analytics.velocity import rank_trending_pages
from editpulse.functions.times import WINDOW_SECONDS
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.typed_history import filter_by_arrival_time
from editpulse.storage.versioned import VersionedTable


def page_view(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of edit counts per page. Its cutoff is committed with the data."""
    schema = "wiki string, title string, timestamp bigint, edits bigint"
    return VersionedTable(spark, path, schema, keys=(*PAGE_KEYS, "timestamp"))


def update_page_view(view: VersionedTable, edits: DataFrame, cutoff: int) -> None:
    """Merge in the edits that arrived between the view's last cutoff and `cutoff` (Unix time)."""
    commit = view.last_commit()
    last_cutoff = commit.notes.get("cutoff")
    if last_cutoff is not None and cutoff <= last_cutoff:
        return
    counts = view.read(commit).unionByName(
        to_edit_counts(filter_by_arrival_time(edits, last_cutoff, cutoff))
    )
    # Edits with an event time at or after the cutoff keep their timestamp until a cutoff passes it.
    future_time = F.when(F.col("timestamp") >= cutoff, F.col("timestamp"))
    by_page = counts.filter(F.col("timestamp") > 0).groupBy(
        *PAGE_KEYS, future_time.alias("still_ahead")
    )
    aggregated = by_page.agg(
        F.min("timestamp").alias("timestamp"), F.sum("edits").alias("edits")
    )
    view.replace(aggregated, cutoff=cutoff)


def trending_pages(
    records: DataFrame, edits: DataFrame, view: VersionedTable, now: int
) -> DataFrame:
    """Run `rank_trending_pages` on the view plus only the `edits` that arrived since its cutoff."""
    commit = view.last_commit()
    cutoff = commit.notes.get("cutoff")
    if cutoff is not None and cutoff > now - WINDOW_SECONDS:
        raise ValueError(
            f"The page view reaches {cutoff}, into the window that ends at {now}."
        )
    counts = view.read(commit).unionByName(
        to_edit_counts(filter_by_arrival_time(edits, cutoff))
    )
    return rank_trending_pages(records, counts, now)
