"""Exact live counts from the epoch directories, and their comparison with history.

Epoch numbers reset when a checkpoint is lost, so this module selects the current row by write
time, never by epoch number.
"""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import order_by_count_desc
from editpulse.operators.joins import merge_counts
from editpulse.operators.ranking import top_n
from editpulse.serving.lists import LIST_SIZE, epoch_totals, history_totals
from editpulse.sources.epochs import read_epoch_table


def _get_latest_epoch_and_window_end(epochs: DataFrame) -> Row:
    """Return the latest `epoch` and the `end` of the last complete window, in a single pass."""
    # This yields one row per minute, regardless of the number of wikis and epochs.
    windows = epochs.groupBy("window_end").agg(
        F.max("written_at").alias("written_at"), F.max("epoch").alias("epoch")
    )
    is_complete = F.col("window_end") <= F.max("written_at").over(Window.partitionBy())
    with_end = windows.withColumn(
        "end", F.when(is_complete, F.unix_micros("window_end"))
    )
    return (
        with_end.agg(F.zeroifnull(F.max("epoch")), F.max("end"))
        .toDF("epoch", "end")
        .first()
    )


def _current_counts(epochs: DataFrame, end_micros: int | None) -> DataFrame:
    latest_count = F.max(F.struct("written_at", "edit_count"))["edit_count"]
    rows = epochs.filter(
        F.col("window_end") == F.timestamp_micros(F.lit(end_micros).cast("bigint"))
    )
    return rows.groupBy("wiki", "window_end").agg(latest_count.alias("edit_count"))


def live_window_counts(epochs: DataFrame) -> DataFrame:
    """Return each wiki's current `edit_count` in the latest window complete at the last write."""
    return _current_counts(epochs, _get_latest_epoch_and_window_end(epochs).end)


def top_live_wikis(epochs: DataFrame, limit: int = LIST_SIZE) -> DataFrame:
    """Return the top wikis of the live window, with their overcounted sum over the latest epoch."""
    latest = _get_latest_epoch_and_window_end(epochs)
    top_wikis = top_n(
        _current_counts(epochs, latest.end), limit, order_by_count_desc("edit_count")
    )
    epoch_sums = epoch_totals(epochs, latest.epoch).toDF("epoch_wiki", "epoch_sum")
    joined = top_wikis.join(
        epoch_sums, F.col("wiki").eqNullSafe(F.col("epoch_wiki")), "left"
    )
    return joined.select(
        "rank",
        "wiki",
        "window_end",
        "edit_count",
        F.zeroifnull("epoch_sum").alias("epoch_sum"),
    )


def compare_live_to_history(history: DataFrame, live: DataFrame) -> DataFrame:
    """Return one row per wiki with its share of each layer; `lift` > 1 means busier than usual."""
    counts = merge_counts(
        ["wiki"],
        live.select("wiki", F.col("edit_count").alias("live_edits")),
        history.select("wiki", F.col("total_edits").alias("history_edits")),
    )
    sums = F.struct(
        F.sum("live_edits").alias("live"), F.sum("history_edits").alias("history")
    )
    totals = counts.agg(sums).scalar()
    shares = counts.withColumns(
        {
            "live_share": F.try_divide("live_edits", totals["live"]),
            "history_share": F.try_divide("history_edits", totals["history"]),
        }
    )
    return shares.withColumn("lift", F.try_divide("live_share", "history_share"))


def speed_top_complete_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 15 wikis by exact count in the last complete five-minute window."""
    return top_live_wikis(read_epoch_table(spark, data_dir))


def live_vs_history_by_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wiki's count in the last complete five-minute window with its all-time count."""
    live = live_window_counts(read_epoch_table(spark, data_dir))
    return compare_live_to_history(history_totals(spark, data_dir), live)
