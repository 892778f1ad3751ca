"""Retention for the epoch directories: archive old windows so that their files can be deleted.

Each window and wiki has one *current* row across all epochs. A file must be retained while it holds
the current row of a window that ends after the cutoff, or while the dashboard reads its epoch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import HOUR, timestamp_literal
from editpulse.operators.joins import merge_counts
from editpulse.operators.spans import get_time_range
from editpulse.serving.current_counts import (
    PRECEDENCE,
    read_counts_since,
    upsert_counts,
)
from editpulse.session import shuffle_partitions
from editpulse.sources.epochs import latest_epoch, read_epoch_table
from editpulse.storage import files
from editpulse.storage.workspace import materialize, new_scratch_path


def _current_rows(epochs: DataFrame, archive_path: str) -> DataFrame:
    """Return the current rows stored in epoch files, breaking ties by lowest file path.

    The archive is included because a retained file may hold a stale row whose newer version was in
    a deleted file.
    """
    earliest_start = get_time_range(epochs, "window_start").first_minute
    archived = read_counts_since(epochs.sparkSession, archive_path, earliest_start)
    order_cols = (
        F.unix_micros("written_at"),
        F.col("edit_count"),
        F.unix_micros("window_end"),
    )
    sort_key = F.struct(
        *map(F.bitwise_not, order_cols), F.isnull("file_path"), "file_path"
    )
    latest_row = F.min_by(F.struct(*PRECEDENCE, "file_path"), sort_key).alias("winner")
    grouped = epochs.unionByName(archived, allowMissingColumns=True).groupBy(
        "window_start", "wiki"
    )
    current = grouped.agg(latest_row).select("window_start", "wiki", "winner.*")
    return current.filter(F.col("file_path").isNotNull())


def archive_old_windows(
    epochs: DataFrame, archive_path: str, cutoff: int | None = None
) -> DataFrame:
    """Upsert windows that ended by `cutoff` into the archive and mark the files safe to delete.

    `epochs` holds the rows of the epoch directories with their `epoch` and `file_path`. The cutoff
    is in Unix time and defaults to the start of the hour of the last write. Returns each file's
    `row_count`, current `live_rows` and `archived_rows`, and `action`: "kept" or "removed".

    No epoch file is modified. The operation is idempotent: a rerun produces the same archive and
    the same actions, even if any of the files marked "removed" have since been deleted.
    """
    if cutoff is None:
        cutoff = get_time_range(epochs, "written_at").last_second // HOUR * HOUR
    current = materialize(_current_rows(epochs, archive_path), "current-rows")
    is_live = F.col("window_end") > timestamp_literal(cutoff)
    upsert_counts(current.filter(~is_live), archive_path)

    is_served = F.col("epoch") == latest_epoch(epochs)
    row_counts = epochs.groupBy("file_path").agg(
        F.count("*").alias("row_count"), F.count_if(is_served).alias("served_rows")
    )
    current_counts = current.groupBy("file_path").agg(
        F.count_if(is_live).alias("live_rows"),
        F.count_if(~is_live).alias("archived_rows"),
    )
    action = F.when(F.col("live_rows") + F.col("served_rows") > 0, "kept").otherwise(
        "removed"
    )
    file_actions = merge_counts(["file_path"], row_counts, current_counts).withColumn(
        "action", action
    )
    return materialize(file_actions.drop("served_rows"), "retention")


class EpochCopy:
    """A temporary copy of epoch files that is private to this run and therefore safe to prune."""

    def __init__(self, epochs: DataFrame) -> None:
        self._spark = epochs.sparkSession
        self._root = new_scratch_path(self._spark, "epoch-copy")
        rows = epochs.withColumn("file", F.sha2("file_path", 256))
        self._schema = rows.schema
        by_file = rows.repartition(shuffle_partitions(self._spark), "file")
        by_file.write.parquet(
            self._root, mode="errorifexists", partitionBy=["epoch", "file"]
        )
        files.remove_on_exit(self._spark, self._root)

    def read(self) -> DataFrame:
        """Read the remaining files. Each row keeps the `file_path` of its source file."""
        return self._spark.read.schema(self._schema).parquet(self._root)

    def prune(self, archive_path: str, cutoff: int | None = None) -> DataFrame:
        """Run `archive_old_windows`, and only then delete the expired files and epochs."""
        rows = self.read()
        file_actions = archive_old_windows(rows, archive_path, cutoff)
        reversed_path = F.reverse(F.split("_metadata.file_path", "/"))
        locations = rows.select(
            "file_path",
            reversed_path[2].alias("folder"),
            reversed_path[1].alias("name"),
        )
        expired_name = F.when(F.col("action") == "removed", F.col("name"))
        epoch_dirs = (
            locations.distinct()
            .join(file_actions, "file_path")
            .groupBy("folder")
            .agg(F.collect_list(expired_name), F.bool_and(expired_name.isNotNull()))
        )
        for epoch_dir, expired, all_expired in materialize(
            epoch_dirs, "released"
        ).toLocalIterator():
            for path in (
                [epoch_dir]
                if all_expired
                else [f"{epoch_dir}/{name}" for name in expired]
            ):
                files.remove(self._spark, f"{self._root}/{path}")
        return file_actions


def speed_epoch_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune a copy of the epoch directories as of the last full hour; return each file's action."""
    return EpochCopy(read_epoch_table(spark, data_dir)).prune(
        new_scratch_path(spark, "archive")
    )
