"""Deduplicate events in the history that were sent or delivered more than once."""

import math
from collections import Counter
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.times import arrival_date
from editpulse.schemas import EDIT_FIELDS
from editpulse.session import shuffle_partitions
from editpulse.sources.tables import EDITS
from editpulse.storage.parquet import replace_table
from editpulse.storage.workspace import materialize, new_scratch_path

# `timestamp` is the leading key because it resolves nearly every sort comparison on its own.
DEDUP_KEYS = ("timestamp", *[name for name in EDIT_FIELDS if name != "timestamp"])


def _all_fields_null() -> Column:
    return reduce(and_, [F.col(name).isNull() for name in EDIT_FIELDS])


def _aggregate_events(
    df: DataFrame, copy_count: Column, send_count: Column, *extra_keys: str
) -> DataFrame:
    first_arrival = F.min(F.struct("arrived_at", "record_id")).alias("first")
    return (
        df.groupBy(*DEDUP_KEYS, *extra_keys)
        .agg(
            first_arrival,
            copy_count.alias("copies"),
            send_count.cast("bigint").alias("sends"),
        )
        .select("first.record_id", *EDIT_FIELDS, "first.arrived_at", "copies", "sends")
        .withColumn("arrival_date", arrival_date())
    )


def _deduplicate_by_sort(edits: DataFrame) -> DataFrame:
    send_rank = F.dense_rank().over(
        Window.partitionBy(*DEDUP_KEYS, "range").orderBy("record_id")
    )
    return _aggregate_events(
        edits.withColumn("send", send_rank), F.count("*"), F.max("send"), "range"
    )


def _deduplicate_by_aggregation(edits: DataFrame) -> DataFrame:
    copies_per_send = edits.groupBy(*DEDUP_KEYS, "arrived_at", "record_id").count()
    return _aggregate_events(copies_per_send, F.sum("count"), F.count("*")).hint(
        "rebalance", "arrival_date"
    )


def _timestamp_as_double() -> Column:
    return F.zeroifnull("timestamp").cast("double")


def _time_partition_bounds(spark: SparkSession) -> Column:
    """Estimate timestamp quantiles that split readable rows evenly across shuffle partitions."""
    num_partitions = shuffle_partitions(spark)
    probabilities = [i / num_partitions for i in range(num_partitions + 1)]
    return F.percentile_approx(
        F.when(~_all_fields_null(), _timestamp_as_double()),
        probabilities,
        10 * num_partitions,
    ).alias("cuts")


def distinct_events(edits: DataFrame, cuts: list[float] | None = None) -> DataFrame:
    """Return each event's earliest record, with its row count (`copies`) and id count (`sends`).

    Edit records have no event id, so rows that match on all eight fields are duplicates.

    Duplicates share a `timestamp`, so range partitioning on the `cuts` boundaries co-locates them
    in one shuffle and leaves each task with few `arrival_date` values. Hot timestamps that fill a
    whole range, as the default 0 can, use map-side aggregation instead to avoid skew.
    """
    if cuts is None:
        cuts = edits.agg(_time_partition_bounds(edits.sparkSession)).first().cuts or []
    hot_keys = [timestamp for timestamp, count in Counter(cuts).items() if count > 1]
    splits = sorted({-math.inf, 0.0, *cuts, math.inf})
    non_skewed = edits.filter(~_timestamp_as_double().isin(hot_keys)).withColumn(
        "time", _timestamp_as_double()
    )
    bucketed = Bucketizer(splits=splits, inputCol="time", outputCol="range").transform(
        non_skewed
    )
    bucketed = bucketed.withColumn("range", F.col("range").cast("int"))
    events = _deduplicate_by_sort(bucketed.repartitionById(len(splits) - 1, "range"))
    return (
        events.union(
            _deduplicate_by_aggregation(
                edits.filter(_timestamp_as_double().isin(hot_keys))
            )
        )
        if hot_keys
        else events
    )


def deduplicate(edits: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite `output_path` with distinct events, partitioned by arrival date, and read it back.

    Rows whose edit fields are all null cannot be deduplicated and go to `quarantine_path`. The
    scan that finds them also computes the timestamp partition bounds for the remaining rows.
    """
    observation = Observation()
    observed_edits = edits.observe(
        observation, _time_partition_bounds(edits.sparkSession)
    )
    invalid_edits = materialize(observed_edits.filter(_all_fields_null()), "unreadable")
    replace_table(invalid_edits.hint("rebalance"), quarantine_path)
    events = distinct_events(
        edits.filter(~_all_fields_null()), observation.get["cuts"] or []
    )
    return replace_table(events, output_path, "arrival_date", regroup=False)


def history_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed history and return the events that were written."""
    scratch_dir = new_scratch_path(spark, "deduplication")
    events = deduplicate(
        EDITS.read(spark, data_dir),
        f"{scratch_dir}/history",
        f"{scratch_dir}/quarantine",
    )
    return events.drop("arrival_date")
