"""Maintain a precomputed ranking of the top wikis by edit count in each sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import order_by_count_desc
from editpulse.functions.times import timestamp_literal
from editpulse.operators.ranking import top_n_per_group
from editpulse.operators.spans import get_time_range
from editpulse.sources import replay
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, for_each_epoch
from editpulse.streaming.speed_layer import live_counts


def leaderboard_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the ranking table under `folder`, with one row per window and rank."""
    schema = (
        "window_start timestamp, rank int, wiki string, "
        "edit_count bigint, window_edits bigint, active_wikis bigint"
    )
    return VersionedTable(
        spark, f"{folder}/ranking", schema, keys=("window_start", "rank")
    )


def rank_windows(counts: DataFrame, size: int) -> DataFrame:
    """Return the top `size` wikis by edit count in each window, joined with the window totals."""
    window_totals = counts.groupBy("window_start").agg(
        F.sum("edit_count").alias("window_edits"), F.count("*").alias("active_wikis")
    )
    top_wikis = top_n_per_group(
        counts, ["window_start"], size, order_by_count_desc("edit_count")
    )
    return top_wikis.join(window_totals, "window_start")


def keep_leaderboard(
    records: DataFrame, folder: str, settings: StreamSettings, size: int = 15
) -> None:
    """Recompute the ranking of the windows updated by each micro-batch.

    A micro-batch contains only updated wikis, so the counts of all wikis are stored in a separate
    table. Wikis are never removed from a window, so the upsert overwrites all its previous ranks.
    """
    spark = records.sparkSession
    ranking_table = leaderboard_table(spark, folder)
    schema = "window_start timestamp, wiki string, edit_count bigint"
    counts_table = VersionedTable(
        spark, f"{folder}/counts", schema, keys=("window_start", "wiki")
    )

    def rank_updated_windows(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(batch_df, batch_id)
        min_window_start = timestamp_literal(
            get_time_range(batch_df, "window_start").first_minute
        )
        recent_counts = counts_table.read().filter(
            F.col("window_start") >= min_window_start
        )
        windows = batch_df.select("window_start").distinct()
        ranking_table.upsert(
            rank_windows(recent_counts, size).join(windows, "window_start", "semi"),
            batch_id,
        )

    counts_table.claim(settings.checkpoint)
    for_each_epoch(live_counts(records), rank_updated_windows, settings)


def stream_top_wikis_each_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained stream and return the stored leaderboard for every window."""
    scratch_dir = new_scratch_path(spark, "leaderboard")
    records = replay.replay_single_batch(spark, data_dir, STREAM_RECORDS).read()
    keep_leaderboard(records, scratch_dir, StreamSettings(f"{scratch_dir}/checkpoint"))
    return leaderboard_table(spark, scratch_dir).read()
