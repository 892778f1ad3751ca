"""Approximate distinct title and editor counts per wiki, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import is_non_empty
from editpulse.functions.sketches import (
    distinct_sketch,
    fingerprint,
    merge_group,
    merged_estimate,
    merged_sketch,
)
from editpulse.functions.times import arrival_date
from editpulse.sources.tables import EDITS
from editpulse.storage.parquet import read_table, replace_partitions
from editpulse.storage.workspace import new_scratch_path

SKETCH_SCHEMA = "wiki string, arrival_date date, editors binary"


def estimate_distinct_per_wiki(edits: DataFrame) -> DataFrame:
    """Return each wiki's exact edit count and approximate distinct title and editor counts."""
    hashed = edits.select("wiki", fingerprint("title"), fingerprint("user"))
    partial_sketches = hashed.groupBy("wiki", merge_group()).agg(
        F.count("*").alias("edits"),
        distinct_sketch("title").alias("titles"),
        distinct_sketch("user").alias("editors"),
    )
    return partial_sketches.groupBy("wiki").agg(
        F.sum("edits").alias("total_edits"),
        merged_estimate("titles").alias("titles"),
        merged_estimate("editors").alias("editors"),
    )


def store_daily_editor_sketches(edits: DataFrame, path: str) -> None:
    """Store a sketch of each wiki's editors for every arrival date in `edits`.

    Other date partitions are preserved, so a daily job only needs to pass the latest day.
    """
    valid_edits = edits.filter(is_non_empty("wiki") & is_non_empty("user"))
    hashed = valid_edits.select(
        "wiki", arrival_date().alias("arrival_date"), fingerprint("user")
    )
    partial_sketches = hashed.groupBy("wiki", "arrival_date", merge_group()).agg(
        distinct_sketch("user").alias("editors")
    )
    daily_sketches = partial_sketches.groupBy("wiki", "arrival_date").agg(
        merged_sketch("editors").alias("editors")
    )
    replace_partitions(daily_sketches, path, "arrival_date")


def estimate_rolling_editors(
    spark: SparkSession, path: str, window_days: int = 7
) -> DataFrame:
    """Estimate daily and rolling distinct editor counts using only the stored sketches.

    Each rolling window covers `window_days` days, up to and including the row's date.
    """
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    daily_estimate = F.when(F.col("age") == 0, F.theta_sketch_estimate("editors"))
    return (
        read_table(spark, path, SKETCH_SCHEMA)
        .withColumn("age", day_offset)
        .groupBy("wiki", F.date_add("arrival_date", "age").alias("arrival_date"))
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.max(daily_estimate).alias("day_editors"),
            merged_estimate("editors").alias("week_editors"),
        )
        .filter(F.col("day_editors").isNotNull())
    )


def approx_distinct_per_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wiki's all-time distinct title and editor counts to within about 1%."""
    return estimate_distinct_per_wiki(EDITS.read(spark, data_dir))


def approx_rolling_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history's daily sketches and estimate daily and weekly editor counts from them."""
    path = new_scratch_path(spark, "daily-editors")
    store_daily_editor_sketches(EDITS.read(spark, data_dir), path)
    return estimate_rolling_editors(spark, path)
