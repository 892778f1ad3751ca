"""Trending pages, backfilled for every sliding window in the edit history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import has_page_key
from editpulse.functions.times import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    floor_to,
    has_event_time,
)
from editpulse.operators.joins import prefilter
from editpulse.operators.ordering import SLICE
from editpulse.operators.ranking import top_n_per_group
from editpulse.operators.sliding import by_hour, explode_windows, sliding_counts
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize


def top_pages_per_window(edits: DataFrame, size: int = 15) -> DataFrame:
    """Return the most edited pages per window, with their rank one minute earlier, if any."""
    counts = sliding_counts(edits.filter(has_page_key() & has_event_time()), PAGE_KEYS)
    top_pages = top_n_per_group(
        counts, ["start"], size, [F.desc("edit_count"), *PAGE_KEYS]
    )
    # Skew is bounded: even a hot page has at most one row per minute here.
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("start")
    has_previous_rank = (
        F.lag("start").over(page_window) == F.col("start") - SLIDE_SECONDS
    )
    return top_pages.select(
        F.timestamp_seconds("start").alias("window_start"),
        "rank",
        *PAGE_KEYS,
        "edit_count",
        F.when(has_previous_rank, F.lag("rank").over(page_window)).alias(
            "previous_rank"
        ),
    )


def burst_episodes(edits: DataFrame, min_edits: int = 5) -> DataFrame:
    """Find each page's runs of consecutive windows with at least `min_edits`, and their peaks."""
    burst_windows = sliding_counts(
        edits.filter(has_page_key() & has_event_time()), PAGE_KEYS, min_edits
    )
    # Gaps and islands: within a run, start and row number advance together.
    # A page has at most one row per minute.
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*PAGE_KEYS).orderBy("start"))
        .cast("bigint")
    )
    peak_start = F.min_by("start", F.struct(-F.col("edit_count"), "start"))
    return (
        burst_windows.withColumn("run", F.col("start") - row_number * SLIDE_SECONDS)
        .groupBy(*PAGE_KEYS, "run")
        .agg(
            F.timestamp_seconds(F.min("start")).alias("episode_start"),
            F.timestamp_seconds(F.max("start") + WINDOW_SECONDS).alias("episode_end"),
            F.count("*").alias("hot_windows"),
            F.max("edit_count").alias("peak_edits"),
            F.timestamp_seconds(peak_start).alias("peak_start"),
        )
        .drop("run")
    )


def _prefilter_shared_titles(edits: DataFrame) -> DataFrame:
    """Keep edits to titles that occur on multiple wikis, allowing false positives; see `prefilter`.

    Only title hashes are shuffled to find them. Hash collisions only add false positives.
    """
    hashed_edits = edits.withColumn("title_hash", F.xxhash64("title"))
    title_flags = hashed_edits.groupBy("title_hash").agg(
        (F.min("wiki") != F.max("wiki")).alias("is_shared")
    )
    shared_hashes = materialize(
        title_flags.filter("is_shared").select("title_hash"), "shared-titles"
    )
    return prefilter(hashed_edits, shared_hashes, ["title_hash"]).drop("title_hash")


def titles_across_wikis(edits: DataFrame) -> DataFrame:
    """Find titles edited on multiple wikis per window, with the first wiki and lag to the second."""
    panes = (
        _prefilter_shared_titles(edits.filter(has_page_key() & has_event_time()))
        .groupBy(*PAGE_KEYS, floor_to("timestamp", SLIDE_SECONDS).alias("minute"))
        .agg(F.count("*").alias("edits"), F.min("timestamp").alias("first"))
    )
    # Most titles occur on only one wiki in a given hour, so drop them before exploding into windows.
    title_hour_window = Window.partitionBy("title", SLICE)
    is_shared = F.min("wiki").over(title_hour_window) != F.max("wiki").over(
        title_hour_window
    )
    partitioned_panes = by_hour(panes, ["title"], edits.count())
    shared_panes = partitioned_panes.withColumn("is_shared", is_shared).filter(
        "is_shared"
    )

    group_keys = ("title", SLICE, "start")
    wiki_counts = (
        explode_windows(shared_panes)
        .groupBy(*group_keys, "wiki")
        .agg(F.sum("edits").alias("edits"), F.min("first").alias("first"))
    )
    wiki_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("first", "wiki")
    )
    second_wiki_start = F.min(F.when(F.col("place") > 1, F.col("first")))
    return (
        wiki_counts.withColumn("place", wiki_rank)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("wikis"),
            F.sum("edits").alias("edit_count"),
            F.min_by("wiki", "place").alias("first_wiki"),
            (second_wiki_start - F.min("first")).alias("spread_seconds"),
        )
        .filter(F.col("wikis") > 1)
        .select(F.timestamp_seconds("start").alias("window_start"), "*")
        .drop(SLICE, "start")
    )


def trending_titles_every_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 trending pages for every window in the edit history."""
    return top_pages_per_window(EDITS.read(spark, data_dir))


def title_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in the edit history during which a page was trending."""
    return burst_episodes(EDITS.read(spark, data_dir))


def cross_wiki_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window in the edit history in which a title was edited on multiple wikis."""
    return titles_across_wikis(EDITS.read(spark, data_dir))
