"""Estimate task counts from row counts.

Spark coalesces shuffle partitions by compressed size. That is a poor predictor of memory use for
tasks that then explode, group and sort their rows, so these shuffles use a fixed partition count.
"""

import math

from pyspark.sql import SparkSession

from editpulse.session import shuffle_partitions

# Even with a 16x fan-out, this many rows take a few hundred megabytes.
ROWS_PER_TASK = 100_000

# Limits task-tracking overhead on the driver. Beyond this, tasks grow and spill instead.
MAX_TASKS = 100_000


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Return a task count that uses all cores and gives each task at most `ROWS_PER_TASK` rows.

    The count is capped at `MAX_TASKS` or the session's shuffle partitions, whichever is greater.
    """
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)
    )
    return min(num_tasks, max(MAX_TASKS, shuffle_partitions(spark)))
