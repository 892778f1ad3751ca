"""Load skew across stream shards when wiki is the partition key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.times import HOUR, arrival_second, floor_to
from editpulse.sources.tables import STREAM_RECORDS

SHARD_HOUR_KEYS = ["shard", "hour_start"]


def hourly_shard_load(records: DataFrame) -> DataFrame:
    """Compute volume, peak records per second and the top partition key per shard and UTC hour."""
    hourly = records.withColumn(
        "hour_start", F.timestamp_seconds(floor_to(arrival_second(), HOUR))
    )
    volumes = (
        hourly.groupBy(*SHARD_HOUR_KEYS, arrival_second())
        .agg(F.count("*").alias("count"), F.sum(F.length("data")).alias("bytes"))
        .groupBy(*SHARD_HOUR_KEYS)
        .agg(
            F.sum("count").alias("records"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("count").alias("peak_per_second"),
        )
    )
    top_keys = (
        hourly.groupBy(*SHARD_HOUR_KEYS, "partition_key")
        .count()
        .groupBy(*SHARD_HOUR_KEYS)
        .agg(
            F.min_by("partition_key", F.struct(-F.col("count"), "partition_key")).alias(
                "top_key"
            ),
            F.max("count").alias("top_key_records"),
        )
    )
    hourly_total = F.sum("records").over(Window.partitionBy("hour_start"))
    return volumes.join(top_keys, SHARD_HOUR_KEYS).select(
        *volumes.columns,
        "top_key",
        (F.col("top_key_records") / F.col("records")).alias("top_key_share"),
        (F.col("records") / hourly_total).alias("shard_share"),
    )


def shard_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly load on each shard of the retained stream, for capacity planning."""
    return hourly_shard_load(STREAM_RECORDS.read(spark, data_dir))
