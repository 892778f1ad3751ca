"""Read the typed history (one Parquet row per delivered record), the input to most batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import epoch_seconds_to_date, timestamp_literal
from editpulse.schemas import HISTORY_ROW_SCHEMA


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history at `path`, including `arrival_date` if it is a partition column."""
    return spark.read.schema(HISTORY_ROW_SCHEMA).parquet(path)


def filter_by_arrival_time(
    edits: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Filter to rows that arrived in [start, end), in epoch seconds. None means unbounded.

    Applies partition pruning if the history is partitioned by `arrival_date`.
    """
    has_arrival_date = "arrival_date" in edits.columns
    if start is not None:
        edits = edits.filter(F.col("arrived_at") >= timestamp_literal(start))
        edits = (
            edits.filter(F.col("arrival_date") >= epoch_seconds_to_date(start))
            if has_arrival_date
            else edits
        )
    if end is not None:
        edits = edits.filter(F.col("arrived_at") < timestamp_literal(end))
        edits = (
            edits.filter(F.col("arrival_date") <= epoch_seconds_to_date(end - 1))
            if has_arrival_date
            else edits
        )
    return edits
