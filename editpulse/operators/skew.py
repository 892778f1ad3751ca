"""Handle data skew with a separate plan for keys that are too large for one task.

A key is *hot* if it would fill more than half of an average shuffle partition. Hot keys are
detected by sampling. Both plans are exact, so sampling error affects performance, not correctness.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.operators.sizing import estimate_task_count
from editpulse.session import shuffle_partitions

SAMPLE_FRACTION = 0.01

# A key with fewer sampled rows than this is never hot, regardless of its share of the sample.
MIN_SAMPLED_ROWS = 50

Transform = Callable[[DataFrame], DataFrame]


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], num_tasks: int = 1
) -> Column | None:
    """Return a non-nullable predicate matching rows with hot keys, or None if no key is hot.

    The predicate lists the hot key hashes, which number fewer than twice the partition count.
    That count is the greater of the session's shuffle partitions and `num_tasks`.
    """
    key_hash = F.xxhash64(*keys)
    sample_counts = (
        rows.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
    )
    num_partitions = max(shuffle_partitions(rows.sparkSession), num_tasks)
    threshold = sample_counts.agg(F.sum("count")).scalar() / (2 * num_partitions)
    hot_keys = sample_counts.filter(
        (F.col("count") >= MIN_SAMPLED_ROWS) & (F.col("count") > threshold)
    )
    hashes = [row[0] for row in hot_keys.collect()]
    return key_hash.isin(hashes) if hashes else None


def transform_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform,
    by_range: bool = False,
) -> DataFrame:
    """Apply a per-key transformation, using a single shuffle for non-skewed keys.

    `transform` receives the non-skewed rows already partitioned by key (by hash, or by range if
    `by_range`), so aggregations and windows on any superset of `keys` need no further shuffle.
    `hot_transform` receives the hot-key rows without repartitioning. It must produce the same
    result without moving a whole key into one task. `rows` is counted first so that larger inputs
    get more tasks rather than larger ones.
    """
    num_tasks = estimate_task_count(rows.sparkSession, rows.count())

    def partition_by_key(df: DataFrame) -> DataFrame:
        repartition = df.repartitionByRange if by_range else df.repartition
        return repartition(num_tasks, *keys)

    is_hot = hot_key_condition(rows, keys, num_tasks)
    if is_hot is None:
        return transform(partition_by_key(rows))
    return transform(partition_by_key(rows.filter(~is_hot))).unionByName(
        hot_transform(rows.filter(is_hot))
    )
