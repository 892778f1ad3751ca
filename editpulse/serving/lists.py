"""Ranked lists of wikis from the batch and speed layers.

Throughout, `history` has `total_edits` per wiki and `live` has `edit_count` per wiki.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.display import as_text
from editpulse.functions.records import order_by_count_desc
from editpulse.operators.ranking import top_n
from editpulse.plans.batch_views import count_by
from editpulse.sources.epochs import filter_by_epoch, latest_epoch, read_epoch_table
from editpulse.sources.tables import EDITS
from editpulse.storage import files
from editpulse.storage.workspace import materialize, new_scratch_path

ENDPOINTS = ("speed", "batch")
LIST_SIZE = 15
MERGED_SIZE = 20


def history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time `total_edits` per wiki from a data directory."""
    return count_by(EDITS.read(spark, data_dir), "wiki")


def epoch_totals(epochs: DataFrame, epoch: int) -> DataFrame:
    """Sum `edit_count` per wiki over all rows of one epoch.

    This is a cheap proxy for activity, not an edit count: each edit falls in five sliding windows,
    and wikis not updated in the epoch are missing. See `serving.live` for exact counts.
    """
    return (
        filter_by_epoch(epochs, epoch)
        .groupBy("wiki")
        .agg(F.sum("edit_count").alias("edit_count"))
    )


def union_with_source(history: DataFrame, live: DataFrame) -> DataFrame:
    """Union the counts of both layers as `total_edits`, with `source` set to `batch` or `speed`."""
    batch = history.select("wiki", "total_edits", F.lit("batch").alias("source"))
    return batch.union(live.select("wiki", "edit_count", F.lit("speed")))


def merged_sort_order() -> list[Column]:
    """Return the sort order for the output of `union_with_source`."""
    return [*order_by_count_desc("total_edits"), F.asc("source")]


def merged_top_n(
    history: DataFrame, live: DataFrame, limit: int = MERGED_SIZE
) -> DataFrame:
    """Rank the highest counts across both layers. A wiki may appear once per layer."""
    top_wikis = top_n(union_with_source(history, live), limit, merged_sort_order())
    return top_wikis.select("rank", "wiki", "total_edits", "source")


def build_json_rows(
    history: DataFrame, live: DataFrame, limit: int = LIST_SIZE
) -> DataFrame:
    """Format the top wikis of the `speed` and `batch` endpoints as text and string-valued JSON."""

    def build_rows(endpoint: str, totals: DataFrame, count_col: str) -> DataFrame:
        payload = F.struct(
            as_text("wiki").alias("wiki"), as_text(count_col).alias(count_col)
        )
        return top_n(totals, limit, order_by_count_desc(count_col)).select(
            F.lit(endpoint).alias("endpoint"),
            "rank",
            as_text("wiki").alias("wiki"),
            as_text(count_col).alias("edits"),
            F.to_json(payload).alias("json_row"),
        )

    return build_rows("speed", live, "edit_count").union(
        build_rows("batch", history, "total_edits")
    )


def publish_json(rows: DataFrame, output_dir: str) -> None:
    """Collect the small `build_json_rows` output and write `speed.json` and `batch.json` arrays."""
    sorted_rows = sorted(rows.select("rank", "endpoint", "json_row").collect())
    for endpoint in ENDPOINTS:
        json_objects = ",".join(
            row.json_row for row in sorted_rows if row.endpoint == endpoint
        )
        files.write_text(
            rows.sparkSession, f"{output_dir}/{endpoint}.json", f"[{json_objects}]"
        )


def serving_merged_top(
    spark: SparkSession, data_dir: str, epoch: int = 71
) -> DataFrame:
    """Report the top 20 across the all-time counts and the live counts of `epoch`."""
    live = epoch_totals(read_epoch_table(spark, data_dir), epoch)
    return merged_top_n(history_totals(spark, data_dir), live)


def serving_json_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 15 wikis of the latest epoch and of all time, and return their rows."""
    epochs = read_epoch_table(spark, data_dir)
    live = epoch_totals(epochs, latest_epoch(epochs))
    rows = materialize(
        build_json_rows(history_totals(spark, data_dir), live), "json-rows"
    )
    publish_json(rows, new_scratch_path(spark, "json-lists"))
    return rows
