"""Manage intermediate tables on shared storage that survives executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from editpulse.storage import files

_pending_cleanup: ContextVar[list[str]] = ContextVar("to_release")


def _default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`, grouped by application.

    A local session without that setting uses its warehouse folder instead.
    """
    app_dir = f"editpulse-{spark.sparkContext.applicationId}"
    return f"{_default_scratch_root(spark)}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a Parquet table on shared storage and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner accurate size statistics, so downstream
    joins broadcast the table only if it is small and can otherwise split skewed partitions.
    The table is written to a new folder owned by this run. It is deleted when the enclosing
    `scratch_tables` block exits, or on application exit if there is no such block.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path, mode="errorifexists")
    files.remove_on_exit(spark, path)
    _pending_cleanup.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialised in the block on exit. The block must write its output first."""
    scratch_paths: list[str] = []
    token = _pending_cleanup.set(scratch_paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for path in scratch_paths:
            files.remove(spark, path)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialise the result of `step`, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_tables(spark):
        return outer_context.run(materialize, step(), prefix)
