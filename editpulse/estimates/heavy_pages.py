"""Approximate detection of heavy-hitter pages without keeping a count for every page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import has_page_key
from editpulse.functions.sketches import merge_group
from editpulse.sources.tables import EDITS


def find_heavy_hitter_pages(
    edits: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Return all pages with over 1 / `inverse_support` of edits, and none below half that share.

    A single pass builds frequent-item sketches with 20 * `inverse_support` counters. Their error
    is below a fifth of the support threshold, so a cutoff at 75% of it satisfies both bounds.
    """
    num_counters = F.lit(20 * inverse_support)
    # The sketch takes a single string, so length-prefix the key to allow splitting it later.
    page_key = F.concat(F.length("wiki"), F.lit(":"), "wiki", "title")
    partial_sketches = (
        edits.filter(has_page_key())
        .groupBy(merge_group())
        .agg(
            F.call_function("approx_top_k_accumulate", page_key, num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("edits"),
        )
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("edits").alias("all_edits"),
    )
    top_pages = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(2 * inverse_support)
    )

    wiki_start = F.instr("item", ":") + 1
    wiki_length = F.substring_index("item", ":", 1).cast("int")
    return (
        merged.select(F.inline(top_pages), "all_edits")
        .filter(F.col("count") > 0.75 * F.col("all_edits") / inverse_support)
        .select(
            F.substr("item", wiki_start, wiki_length).alias("wiki"),
            F.substr("item", wiki_start + wiki_length).alias("title"),
            F.col("count").alias("estimated_edits"),
            "all_edits",
        )
    )


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pages account for more than 0.1% of all edits in the history."""
    return find_heavy_hitter_pages(EDITS.read(spark, data_dir))
