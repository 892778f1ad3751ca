"""The batch layer: all-time edit counts from the raw history."""

import logging
import time
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from editpulse.operators.preview import log_top_rows
from editpulse.schemas import project_edit_schema
from editpulse.session import overridden, run_concurrently, get_unset_settings
from editpulse.sources.raw_history import folder_date, read_raw_history, restore_folders
from editpulse.sources.tables import RAW_FILES
from editpulse.storage.parquet import read_table, replace_table
from editpulse.storage.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

DIMENSIONS = ("wiki", "type", "bot")

# Maps each batch view to its grouping columns.
VIEWS = {
    "domain_counts": ("wiki",),
    "type_counts": ("type",),
    "bot_counts": ("bot",),
    "wiki_type_counts": ("wiki", "type"),
}
PREVIEWED_VIEWS = ("domain_counts", "type_counts", "bot_counts")
PREVIEW_ROWS = 10

# JSON parsing outweighs the file open cost, so size input partitions by bytes more than file count.
RAW_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def count_by(edits: DataFrame, *keys: str) -> DataFrame:
    """Count rows per group as `total_edits`; null and '' keys each form their own group."""
    return edits.groupBy(*keys).agg(F.count("*").alias("total_edits"))


def view_schema(view_name: str) -> StructType:
    """Return the schema of a view in `VIEWS`."""
    return project_edit_schema(VIEWS[view_name]).add("total_edits", LongType())


def read_view(spark: SparkSession, views_path: str, view_name: str) -> DataFrame:
    """Read a batch view stored under `views_path`."""
    return read_table(spark, f"{views_path}/{view_name}", view_schema(view_name))


def write_views(edits: DataFrame, views_path: str) -> int:
    """Overwrite all four views under `views_path` and return the total edit count.

    The edits are scanned once and aggregated by all dimensions; each view rolls up those counts.
    """
    base_counts = materialize(count_by(edits, *DIMENSIONS), "finest-counts")

    def write_view(view_name: str) -> None:
        counts = base_counts.groupBy(*VIEWS[view_name]).agg(
            F.sum("total_edits").alias("total_edits")
        )
        replace_table(counts, f"{views_path}/{view_name}")

    run_concurrently(edits.sparkSession, write_view, VIEWS)
    return base_counts.agg(F.sum("total_edits")).first()[0] or 0


def run_batch_layer(
    spark: SparkSession,
    history_path: str,
    views_path: str,
    scan_metrics: Observation | None = None,
) -> int:
    """Recompute the batch views from the raw history and return the number of records read."""
    start_time = time.perf_counter()
    with overridden(spark, get_unset_settings(spark, RAW_SCAN_SETTINGS)):
        record_count = write_views(
            read_raw_history(spark, history_path, DIMENSIONS, scanned=scan_metrics),
            views_path,
        )
    elapsed = time.perf_counter() - start_time
    for view_name in PREVIEWED_VIEWS:
        log_top_rows(
            log,
            view_name,
            read_view(spark, views_path, view_name),
            "total_edits",
            PREVIEW_ROWS,
        )
    log.info(
        "Read %d records in %.2f s (%.0f records/s)",
        record_count,
        elapsed,
        record_count / elapsed,
    )
    return record_count


def union_views(spark: SparkSession, views_path: str) -> DataFrame:
    """Union the stored views and a grand total row, tagging each row with `view_name`."""
    views = {name: read_view(spark, views_path, name) for name in VIEWS}
    total = F.zeroifnull(F.sum("total_edits")).alias("total_edits")
    views["total"] = views["bot_counts"].agg(total)
    tagged_views = [
        df.withColumn("view_name", F.lit(name)) for name, df in views.items()
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_views
    )
    return combined.select("view_name", *DIMENSIONS, "total_edits")


def daily_counts(
    spark: SparkSession, history_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Count records per folder date and wiki, scanning only the folders in the date range."""
    return count_by(
        read_raw_history(spark, history_path, ("wiki",), start_date, end_date),
        "folder_date",
        "wiki",
    )


def batch_layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch layer over the raw files and return the stored views."""
    scratch_dir = new_scratch_path(spark, "batch")
    restore_folders(RAW_FILES.read(spark, data_dir), f"{scratch_dir}/history")
    run_batch_layer(spark, f"{scratch_dir}/history", f"{scratch_dir}/views")
    return union_views(spark, f"{scratch_dir}/views")


def raw_date_range_counts(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Count records per day and wiki over the last `days` calendar days of the raw files."""
    raw_files = RAW_FILES.read(spark, data_dir)
    end_date = raw_files.agg(F.max(folder_date())).first()[0] or date.max
    start_date = end_date - timedelta(days=days - 1)
    history_path = new_scratch_path(spark, "history")
    restore_folders(raw_files.filter(folder_date() >= start_date), history_path)
    return daily_counts(spark, history_path, start_date, end_date)
