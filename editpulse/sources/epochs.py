"""Read and write epoch folders, which hold the window counts updated by each speed layer micro-batch.

Counts are cumulative, so the latest row for a window and wiki supersedes earlier rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.sources.tables import SPEED_EPOCHS
from editpulse.storage import files
from editpulse.storage.parquet import read_table

STORED_EPOCH_SCHEMA = (
    "written_at timestamp, window_start timestamp, window_end timestamp, "
    "wiki string, edit_count bigint, epoch bigint"
)

# Files in `epoch-N` folders store this struct instead of `window_start` and `window_end`.
WINDOW_COLUMN = "window struct<start: timestamp, end: timestamp>"


def extract_epoch_from_path() -> Column:
    """Extract the integer after `epoch-` in `file_path`, or null if there is no match."""
    return F.regexp_extract("file_path", r"epoch-(\d+)", 1).try_cast("bigint")


def read_epoch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `speed_epochs` table and add an `epoch` column."""
    return SPEED_EPOCHS.read(spark, data_dir).withColumn(
        "epoch", extract_epoch_from_path()
    )


def write_epoch(counts: DataFrame, root: str, epoch: int) -> None:
    """Write an epoch's counts to partition `epoch=N`, overwriting any previous attempt."""
    timestamped = counts.select(F.current_timestamp().alias("written_at"), "*")
    timestamped.write.parquet(
        f"{root}/epoch={epoch}", mode="overwrite", compression="snappy"
    )


def read_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Read all epochs under `root`. Filtering on `epoch` prunes the other folders.

    Supports both the speed layer's `epoch=N` partitions and `epoch-N` folders with a nested
    `window` struct, as typically written by plain Structured Streaming sinks.
    """
    if not files.list_folder_numbers(spark, root, "epoch-"):
        return read_table(spark, root, STORED_EPOCH_SCHEMA)
    nested = _read_nested_epochs(spark, f"{root}/epoch-*")
    if not files.list_folder_numbers(spark, root, "epoch="):
        return nested
    partitioned = (
        spark.read.schema(STORED_EPOCH_SCHEMA)
        .option("basePath", root)
        .parquet(f"{root}/epoch=*")
    )
    return nested.unionByName(partitioned)


def read_epoch(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    """Read a single epoch under `root` without listing the other epoch folders."""
    if files.exists(spark, f"{root}/epoch-{epoch}"):
        return _read_nested_epochs(spark, f"{root}/epoch-{epoch}")
    rows = read_table(spark, f"{root}/epoch={epoch}", STORED_EPOCH_SCHEMA)
    return rows.withColumn("epoch", F.lit(epoch).cast("bigint"))


def _read_nested_epochs(spark: SparkSession, path_glob: str) -> DataFrame:
    rows = spark.read.schema(
        f"{WINDOW_COLUMN}, wiki string, edit_count bigint"
    ).parquet(path_glob)
    return rows.withColumn("file_path", F.col("_metadata.file_path")).select(
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "wiki",
        "edit_count",
        F.regexp_extract("file_path", r"/epoch-(\d+)/[^/]*$", 1)
        .try_cast("bigint")
        .alias("epoch"),
    )


def latest_stored_epoch(spark: SparkSession, root: str) -> int:
    """Return the latest epoch under `root` with no write in progress, or 0 if there is none."""
    for epoch in reversed(files.list_folder_numbers(spark, root, "epoch[=-]")):
        if not files.exists(spark, f"{root}/epoch={epoch}/_temporary"):
            return epoch
    return 0


def next_free_epoch(spark: SparkSession, root: str) -> int:
    """Return the highest epoch number under `root` plus one, or 0 if there is none."""
    return max(files.list_folder_numbers(spark, root, "epoch[=-]"), default=-1) + 1


def latest_epoch(epochs: DataFrame) -> int:
    """Return the maximum `epoch`, or 0 if there is none."""
    return epochs.agg(F.max("epoch")).first()[0] or 0


def filter_by_epoch(epochs: DataFrame, epoch: int) -> DataFrame:
    """Filter to a single epoch using predicates that can be pushed down to the scan."""
    if "file_path" in epochs.columns:
        # Parquet supports pushdown for substring filters, but not for `extract_epoch_from_path`.
        path = F.col("file_path")
        epochs = epochs.filter(
            path.contains(f"epoch-{epoch}") | path.contains("epoch-0")
        )
    return epochs.filter(F.col("epoch") == epoch)


def get_latest_counts(epochs: DataFrame) -> DataFrame:
    """Return the latest count for each window and wiki, given epochs from a single run."""
    grouped = epochs.groupBy("window_start", "window_end", "wiki")
    return grouped.agg(F.max_by("edit_count", "epoch").alias("edit_count"))
