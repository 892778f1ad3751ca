"""Column expressions for building and merging sketches.

Distinct counts use theta sketches, which keep the smallest hashes seen. They are exact up to their
capacity, and unlike Spark's HLL sketches their estimate does not depend on row order, duplicates
or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from editpulse.functions.records import is_non_empty

# 2^13 hashes: at most 64 KiB stored per sketch, for a standard error of 1.1%.
LOG_CAPACITY = 13

TASKS_PER_MERGE = 1_000


def merge_group() -> Column:
    """Return an extra grouping key for the first stage of a two-stage sketch merge.

    A hot key produces a full sketch in every scan task, too many to merge in a single task.
    """
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE)


def fingerprint(col_name: str) -> Column:
    """Hash a string column to a 64-bit sketch input; null and empty strings become null.

    Spark sorts the input of sketch aggregates, which is far cheaper for numbers than for titles.
    """
    return F.when(is_non_empty(col_name), F.xxhash64(col_name)).alias(col_name)


def distinct_sketch(col_name: str) -> Column:
    """Aggregate fingerprints into a theta sketch."""
    return F.theta_sketch_agg(col_name, LOG_CAPACITY)


def distinct_estimate(col_name: str) -> Column:
    """Aggregate fingerprints into an approximate distinct count."""
    return F.theta_sketch_estimate(distinct_sketch(col_name))


def merged_sketch(col_name: str) -> Column:
    """Aggregate theta sketches into their union."""
    return F.theta_union_agg(col_name, LOG_CAPACITY)


def merged_estimate(col_name: str) -> Column:
    """Aggregate theta sketches into the approximate distinct count of their union."""
    return F.theta_sketch_estimate(merged_sketch(col_name))
