"""Detect epoch folders that would serve incorrect counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import floor_to
from editpulse.operators.ordering import SLICE, max_aggregate, with_preceding_aggregates
from editpulse.sources.epochs import read_epoch_table
from editpulse.storage.workspace import materialize

EPOCHS_PER_SLICE = 10_000


def _count_prefix_matches(summaries: DataFrame) -> DataFrame:
    """Count the longer epoch ids that start with each numeric prefix."""
    epoch_str = F.col("epoch").cast("string")
    prefixes = (
        summaries.filter(F.col("epoch") >= 10)
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length(epoch_str) - 1)))
        .select(F.left(epoch_str, "length").cast("bigint").alias("epoch"))
    )
    return prefixes.groupBy("epoch").agg(F.count("*").alias("prefix_matches"))


def audit_epochs(epochs: DataFrame) -> DataFrame:
    """Return one row of data quality indicators per epoch.

    `surplus_rows` and multiple `generations` indicate a retry or output from mixed runs. An epoch
    is `stale` if a lower epoch id was written later, which means the numbering was reset.
    `prefix_matches` counts the other epochs that a path filter like `%epoch-71%` would match.
    """
    distinct_key_count = F.count_distinct(F.struct("window_start", "wiki"))
    summaries = (
        epochs.filter(F.col("epoch").isNotNull())
        .groupBy("epoch")
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.count_distinct("written_at").alias("generations"),
            F.count("*").alias("row_count"),
            (F.count("*") - distinct_key_count).alias("surplus_rows"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
    )
    summaries = materialize(summaries, "epoch-summaries")
    sliced = summaries.withColumn(SLICE, floor_to("epoch", EPOCHS_PER_SLICE))
    is_stale = F.coalesce(F.col("written_before") > F.col("last_written"), F.lit(False))
    return (
        with_preceding_aggregates(
            sliced, [], ["epoch"], written_before=max_aggregate("last_written")
        )
        .select(*summaries.columns, is_stale.alias("stale"))
        .join(_count_prefix_matches(summaries), "epoch", "left")
        .fillna({"prefix_matches": 0})
    )


def speed_epoch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all stored speed layer epochs."""
    return audit_epochs(read_epoch_table(spark, data_dir))
