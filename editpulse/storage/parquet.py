"""Read and write plain Parquet tables. All writes are idempotent."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editpulse.session import overridden
from editpulse.storage import files


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the table at `path` in `schema` column order, or an empty table if it does not exist."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns)


def replace_table(
    rows: DataFrame, path: str, partition: str | None = None, regroup: bool = True
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return a DataFrame that reads it back.

    Set `regroup=False` to avoid a shuffle when each task already holds only a few partitions.
    """
    _overwrite(rows, path, partition, "static", regroup)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition, "dynamic")


def merge_into_partitions(
    updates: DataFrame,
    path: str,
    partition: str,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert into a time-partitioned table, rewriting only the affected partitions.

    `updates` must match the table's schema. `merge` receives the union of `updates` and the
    existing rows in the affected partitions, and returns the new contents of those partitions.
    """
    affected_partitions = [
        row[0] for row in updates.select(partition).distinct().collect()
    ]
    if affected_partitions:
        existing = read_table(updates.sparkSession, path, updates.schema)
        combined = existing.filter(
            F.col(partition).isin(affected_partitions)
        ).unionByName(updates)
        replace_partitions(merge(combined), path, partition)


def _overwrite(
    rows: DataFrame, path: str, partition: str | None, mode: str, regroup: bool = True
) -> None:
    settings = {}
    if partition and regroup:
        # Rebalance so small partitions produce one file and large ones are split across tasks.
        rows = rows.hint("rebalance", partition)
        # Creating a partition folder has a fixed cost, so use all cores even for small partitions.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
    with overridden(rows.sparkSession, settings):
        writer = rows.write.option("partitionOverwriteMode", mode)
        writer.parquet(
            path, mode="overwrite", partitionBy=partition, compression="snappy"
        )
