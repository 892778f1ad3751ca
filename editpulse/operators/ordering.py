"""Ordered window computations that avoid sending all rows of a key to one task.

A window partitioned by key sorts each key in a single task. These operators split a key's rows
into consecutive slices instead. The window runs within each slice, and one summary row per slice
propagates values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.skew import transform_by_key
from editpulse.session import shuffle_partitions
from editpulse.storage.workspace import materialize

SLICE = "_slice"


def with_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` into roughly equal slices and add the partition ID as `SLICE`.

    The result is materialized because range boundaries are sampled and must be stable across reads.
    """
    partitioned = df.repartitionByRange(*order)
    return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()), "slices")


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add `previous` and `next` structs with the adjacent rows for each key.

    `previous` is null for a key's first row and `next` for its last. Keys must not be null, and
    `order` must uniquely identify each distinct row within a key. Only hot keys are sliced.
    """
    row_struct = F.struct(
        *order, *[name for name in df.columns if name not in (*keys, *order)]
    )

    def add_lag_lead(deduplicated: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return deduplicated.withColumns(
            {
                "previous": F.lag(row_struct).over(window),
                "next": F.lead(row_struct).over(window),
            }
        )

    def fill_from_boundary(neighbour: str, boundary: str) -> Column:
        same_key = F.col(f"{boundary}.key") == F.struct(*keys)
        return F.coalesce(neighbour, F.when(same_key, F.col(f"{boundary}.item"))).alias(
            neighbour
        )

    def transform_hot_keys(hot_df: DataFrame) -> DataFrame:
        sliced = with_range_slices(hot_df.distinct(), [*keys, *order])
        boundaries = _slice_boundaries(
            sliced, F.struct(F.struct(*keys).alias("key"), row_struct.alias("item"))
        )
        # Force one task per slice. They compress so well that Spark would otherwise coalesce them.
        partitioned = sliced.repartitionById(
            shuffle_partitions(hot_df.sparkSession), F.col(SLICE)
        )
        windowed = add_lag_lead(partitioned, *keys, SLICE).join(
            F.broadcast(boundaries), SLICE
        )
        return windowed.select(
            *df.columns,
            fill_from_boundary("previous", "_before"),
            fill_from_boundary("next", "_after"),
        )

    return transform_by_key(
        df,
        keys,
        lambda regular_df: add_lag_lead(regular_df.distinct(), *keys),
        transform_hot_keys,
    )


def _slice_boundaries(sliced: DataFrame, entry: Column) -> DataFrame:
    """Return the entries immediately `_before` and `_after` each slice.

    The result has at most one row per shuffle partition.
    """
    bounds = sliced.groupBy(SLICE).agg(
        F.min(entry).alias("first"), F.max(entry).alias("last")
    )
    window = Window.orderBy(SLICE)
    return bounds.select(
        SLICE,
        F.lag("last").over(window).alias("_before"),
        F.lead("first").over(window).alias("_after"),
    )


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of `value`, which is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum of `value`, which is null for empty input."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum of `value`, which is null for empty input."""
    return MergeableAggregate(value, F.min, F.least)


def with_preceding_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows with the same key.

    `sliced` must have a `SLICE` column that is non-decreasing in `order`: either from
    `with_range_slices`, or a calendar unit if rows are unique per key and second. Keys must not
    be null.
    """
    frame = (Window.unboundedPreceding, -1)
    row_window = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(*frame)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(*frame)

    partials = sliced.groupBy(*keys, SLICE).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    prefix_cols = [
        agg.aggregate(name).over(slice_window).alias(name)
        for name, agg in aggregates.items()
    ]
    prefixes = partials.select(*keys, SLICE, F.struct(*prefix_cols).alias("_carried"))
    windowed = sliced.withColumns(
        {
            name: agg.aggregate(agg.value).over(row_window)
            for name, agg in aggregates.items()
        }
    )
    combined = {
        name: agg.combine(F.col(f"_carried.{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        windowed.join(prefixes, [*keys, SLICE])
        .withColumns(combined)
        .drop("_carried", SLICE)
    )
