"""Spark session setup for the command line and for applications without a session of their own."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")

# Defaults applied only where the deployment has not set a value. They do not affect results.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in get_unset_settings(spark, PREFERRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing parallelism to one task per core, unless already configured.

    By default Spark runs one task per path, and each task result sent to the driver is several
    times the size of its listing.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    return overridden(spark, get_unset_settings(spark, settings))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], object], items: Iterable[Item]
) -> None:
    """Run `job` for each of a few items in a thread pool, so that small jobs run in parallel."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    for future in futures:
        future.result()
