"""Top-N and ranking operators that avoid sorting a whole table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.ordering import (
    with_range_slices,
    sum_aggregate,
    with_preceding_aggregates,
)


def top_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows by `order`, with a 1-based `rank` column."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order: Sequence[Column | str]
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based `rank` column.

    Spark also applies the window group limit before the shuffle, so each task sends at most `n`
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= n)


def with_rank(df: DataFrame, count_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a greater `count_col`.

    Only the distinct counts are sorted. Counts that sum to N have at most sqrt(2N) distinct
    values, which is 1.4 million for a trillion edits, so the ranks of a single group can be
    broadcast. `df` is scanned twice.
    """
    ties = df.groupBy(*keys, count_col).agg(F.count("*").alias("tied"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = ties.select(
        *keys, count_col, (F.zeroifnull(F.sum("tied").over(window)) + 1).alias("rank")
    )
    ranked = df.join(ranks if keys else F.broadcast(ranks), [*keys, count_col])
    return ranked.select(*df.columns, "rank")


def with_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as `rank`. `order` must uniquely identify each row."""
    indexed = with_preceding_aggregates(
        with_range_slices(df, order), [], order, rank=sum_aggregate(F.lit(1))
    )
    return indexed.withColumn("rank", F.col("rank") + 1)
