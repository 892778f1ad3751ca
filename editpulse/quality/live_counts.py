"""Reconcile the speed layer against a batch recount of the same edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.operators.joins import merge_counts
from editpulse.plans.backfill import wiki_window_counts
from editpulse.sources.payloads import decode
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.streaming.speed_layer import speed_layer_restart


def find_miscounted_windows(live_counts: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the windows and wikis whose final live count differs from a recount of `edits`.

    `missing_edits` is positive when records were dropped by the watermark or arrived before the
    job first started. It is negative when the streaming job counted records missing from `edits`.
    """
    comparison = merge_counts(
        ["window_start", "window_end", "wiki"],
        live_counts.withColumnRenamed("edit_count", "live_edits"),
        wiki_window_counts(edits).withColumnRenamed("edit_count", "recounted_edits"),
    )
    count_diff = F.col("recounted_edits") - F.col("live_edits")
    return comparison.filter(count_diff != 0).withColumn("missing_edits", count_diff)


def live_count_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count discrepancies for a speed layer restarted an hour before the stream ends."""
    edits = decode(STREAM_RECORDS.read(spark, data_dir), "wiki", "timestamp")
    return find_miscounted_windows(speed_layer_restart(spark, data_dir), edits)
