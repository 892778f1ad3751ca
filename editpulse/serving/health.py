"""Data freshness checks, based on the latest arrival time in each layer."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.display import DASHBOARD_ZONE, local_time_label
from editpulse.functions.times import MINUTE
from editpulse.sources import tables

# Layers deliver once a minute, so a layer that lags by more than this has missed two deliveries.
TOLERANCE_SECONDS = 3 * MINUTE

# The arrival timestamp column of each table.
ARRIVAL_COLUMNS = (
    (tables.FEED_LINES, "received_at"),
    (tables.STREAM_RECORDS, "arrived_at"),
    (tables.RAW_FILES, "delivered_at"),
    (tables.EDITS, "arrived_at"),
    (tables.SPEED_EPOCHS, "written_at"),
)


def _status(lag_seconds: Column, tolerance_seconds: int) -> Column:
    return (
        F.when(lag_seconds.isNull(), "empty")
        .when(lag_seconds > tolerance_seconds, "behind")
        .otherwise("ok")
    )


def measure_freshness(
    arrivals: Mapping[str, DataFrame], tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return each layer's row count, latest arrival time and lag behind the freshest layer.

    `arrivals` maps a small number of layer names to DataFrames with a single timestamp column.
    """

    def summarize_layer(layer: str) -> DataFrame:
        latest_arrival = F.max(arrivals[layer].columns[0]).alias("newest_at")
        return arrivals[layer].agg(
            F.lit(layer).alias("layer"), F.count("*").alias("row_count"), latest_arrival
        )

    latest_overall = F.max("newest_at").over(Window.partitionBy())
    lag_seconds = F.unix_seconds(latest_overall) - F.unix_seconds("newest_at")
    return (
        reduce(DataFrame.union, map(summarize_layer, arrivals))
        .withColumn("seconds_behind", lag_seconds)
        .withColumn("status", _status(F.col("seconds_behind"), tolerance_seconds))
    )


def live_status(
    epoch_rows: DataFrame, epoch: int, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    """Return one health check row with the served epoch's freshness and the current time."""
    now = F.current_timestamp()
    age_seconds = F.unix_seconds(now) - F.unix_seconds(F.max("written_at"))
    return epoch_rows.agg(
        _status(age_seconds, TOLERANCE_SECONDS).alias("status"),
        F.lit(epoch).alias("latest_epoch"),
        local_time_label(now, zone).alias("time"),
    )


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each table in a data directory, relative to the others."""
    return measure_freshness(
        {
            table.name: table.read(spark, data_dir).select(time_col)
            for table, time_col in ARRIVAL_COLUMNS
        }
    )
