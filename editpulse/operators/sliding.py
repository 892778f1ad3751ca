"""Five-minute sliding window counts over bounded data.

Rows are pre-aggregated by key and minute (or second), then shuffled by key and time bucket so
that a hot key is spread over many tasks. Only rows near a bucket boundary are shuffled twice; the
5x fan-out into windows happens after the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.times import DAY, HOUR, SLIDE_SECONDS, WINDOW_SECONDS, floor_to
from editpulse.operators.ordering import SLICE
from editpulse.operators.sizing import estimate_task_count


def _first_window_start() -> Column:
    return F.col("minute") - (WINDOW_SECONDS - SLIDE_SECONDS)


def by_hour(panes: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Partition per-`minute` aggregates into every hour in which one of their windows starts.

    Adds that hour as `SLICE`. Grouping by any superset of `keys` and `SLICE` needs no further
    shuffle. `size` is the record count before aggregation and determines the number of tasks.
    """
    hours = F.sequence(
        floor_to(_first_window_start(), HOUR), floor_to("minute", HOUR), F.lit(HOUR)
    )
    num_tasks = estimate_task_count(panes.sparkSession, size)
    # Range partitioning by time gives each task few windows, so a per-window top-N shuffles little.
    return panes.withColumn(SLICE, F.explode(hours)).repartitionByRange(
        num_tasks, SLICE, *keys
    )


def explode_windows(bucketed: DataFrame) -> DataFrame:
    """Explode each row from `by_hour` into its windows, adding their `start` in epoch seconds."""
    starts_in_hour = F.sequence(
        F.greatest(_first_window_start(), F.col(SLICE)),
        F.least("minute", F.col(SLICE) + (HOUR - SLIDE_SECONDS)),
        F.lit(SLIDE_SECONDS),
    )
    return bucketed.withColumn("start", F.explode(starts_in_hour))


def sliding_counts(
    edits: DataFrame, keys: Sequence[str], min_count: int = 1
) -> DataFrame:
    """Count rows per key and sliding `timestamp` window, returning `keys`, `start`, `edit_count`.

    Only windows with at least `min_count` rows are returned.
    """
    panes = edits.groupBy(
        *keys, floor_to("timestamp", SLIDE_SECONDS).alias("minute")
    ).count()
    bucketed = by_hour(panes, keys, edits.count())
    if min_count > 1:
        # Prune hours whose total is below the threshold before exploding them into windows.
        hourly_total = F.sum("count").over(Window.partitionBy(*keys, SLICE))
        bucketed = bucketed.withColumn("in_hour", hourly_total).filter(
            F.col("in_hour") >= min_count
        )
    windows = explode_windows(bucketed).groupBy(*keys, SLICE, "start")
    counts = windows.agg(F.sum("count").alias("edit_count")).drop(SLICE)
    return counts.filter(F.col("edit_count") >= min_count)


def trailing_counts(per_second_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `recent_edits`: the trailing five-minute sum of `edits` per key, including this row.

    `per_second_counts` has one row per key and `timestamp`. The result has the UTC day in `SLICE`.
    """
    last_counted_at = F.col("timestamp") + (WINDOW_SECONDS - 1)
    days = F.sequence(
        floor_to("timestamp", DAY), floor_to(last_counted_at, DAY), F.lit(DAY)
    )
    window = Window.partitionBy(*keys, SLICE).orderBy("timestamp")
    # Two cumulative sums update incrementally, whereas a sliding frame is recomputed for each row.
    running_total = F.sum("edits").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired = F.sum("edits").over(
        window.rangeBetween(Window.unboundedPreceding, -WINDOW_SECONDS)
    )
    return (
        per_second_counts.withColumn(SLICE, F.explode(days))
        .withColumn("recent_edits", running_total - F.zeroifnull(expired))
        .filter(F.col("timestamp") >= F.col(SLICE))
    )
