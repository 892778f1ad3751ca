"""All-time edit counts by dimensions that the batch views do not cover."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.display import (
    DASHBOARD_ZONE,
    local_day_label,
    local_time_label,
    offset_minutes,
)
from editpulse.functions.records import UNKNOWN, null_if_empty
from editpulse.functions.times import HOUR, floor_to, has_event_time
from editpulse.operators.skew import transform_by_key
from editpulse.session import shuffle_partitions
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

CUBE_DIMENSIONS = ("wiki", "type", "bot", "namespace")


def _aggregate_grouping_sets(base_counts: DataFrame) -> DataFrame:
    grouping_cols = [
        F.when(F.getbit("level", F.lit(bit)) == 0, F.col(name)).alias(name)
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    ]
    return (
        base_counts.withColumn(
            "level", F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
        )
        .groupBy("user", "level", *grouping_cols)
        .agg(F.sum("count").alias("edits"))
    )


def _cells_per_account(edits: DataFrame) -> DataFrame:
    return _aggregate_grouping_sets(edits.groupBy("user", *CUBE_DIMENSIONS).count())


def _aggregate_hot_accounts(edits: DataFrame) -> DataFrame:
    # Set the partition count explicitly, since Spark's sizing would not account for the explode.
    keys = ["user", *CUBE_DIMENSIONS]
    num_partitions = shuffle_partitions(edits.sparkSession)
    return _aggregate_grouping_sets(
        edits.groupBy(*keys).count().repartition(num_partitions, "user", "wiki")
    )


def count_cube(edits: DataFrame) -> DataFrame:
    """Count edits and exact distinct editors for all 16 grouping sets of the cube dimensions.

    `level` is a bitmask of the rolled-up dimensions, with wiki as the highest bit. It distinguishes
    rolled-up dimensions from actual null values.
    """
    # `cube` would shuffle each account once per cell for the distinct count. Partitioning non-hot
    # accounts by user first keeps the 16x expansion task-local, so only per-cell sums are shuffled.
    records = edits.select(*CUBE_DIMENSIONS, null_if_empty("user").alias("user"))
    cells = transform_by_key(
        records, ["user"], _cells_per_account, _aggregate_hot_accounts
    )
    return cells.groupBy("level", *CUBE_DIMENSIONS).agg(
        F.sum("edits").alias("total_edits"), F.count("user").alias("editors")
    )


def hourly_activity(edits: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Aggregate activity per UTC hour, with labels and daily running totals local to `zone`.

    The hour repeated when DST ends produces two rows, distinguished by their UTC offsets.
    """
    hourly_counts = (
        edits.filter(has_event_time())
        .groupBy(floor_to("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("edits"),
            F.count_if("bot").alias("bot_edits"),
            F.count_distinct(null_if_empty("wiki")).alias("active_wikis"),
        )
    )
    hour_start = F.timestamp_seconds("hour")
    labelled_counts = hourly_counts.select(
        hour_start.alias("hour_start"),
        local_time_label(hour_start, zone).alias("local_label"),
        local_day_label(hour_start, zone).alias("local_day"),
        offset_minutes(hour_start, zone).alias("offset_minutes"),
        "edits",
        "bot_edits",
        "active_wikis",
    )
    day_window = Window.partitionBy("local_day").orderBy("hour_start")
    return labelled_counts.withColumn(
        "day_edits_so_far", F.sum("edits").over(day_window)
    )


def _server_label(index: int) -> Column:
    """Extract a lowercase label from `server_name` (language.family.domain), or else `UNKNOWN`."""
    hostname = F.translate(
        F.trim("server_name"), string.ascii_uppercase, string.ascii_lowercase
    )
    labels = F.split(hostname, r"\.")
    is_well_formed = (F.size(labels) == 3) & ~F.array_contains(labels, "")
    return F.when(is_well_formed, F.get(labels, index)).otherwise(UNKNOWN)


def site_rollup(edits: DataFrame) -> DataFrame:
    """Roll up edits by language, site family and grand total, with each row's share of its parent."""
    site_counts = (
        edits.groupBy("server_name", null_if_empty("wiki").alias("wiki"))
        .count()
        .withColumns({"family": _server_label(1), "language": _server_label(0)})
    )
    site_counts = materialize(site_counts, "sites")

    def aggregate_level(level: str, *keys: str) -> DataFrame:
        return site_counts.groupBy(*keys).agg(
            F.lit(level).alias("level"),
            F.zeroifnull(F.sum("count")).alias("total_edits"),
            F.count_distinct("wiki").alias("wikis"),
        )

    family_totals = aggregate_level("family", "family")
    grand_total = site_counts.agg(F.sum("count")).scalar()
    rollup = (
        aggregate_level("language", "family", "language")
        .join(
            site_counts.groupBy("family").agg(F.sum("count").alias("parent_edits")),
            "family",
        )
        .unionByName(
            family_totals.withColumn("parent_edits", grand_total),
            allowMissingColumns=True,
        )
        .unionByName(aggregate_level("all"), allowMissingColumns=True)
    )
    share = F.coalesce(F.col("total_edits") / F.col("parent_edits"), F.lit(1.0))
    return rollup.select(
        "level",
        "family",
        "language",
        "total_edits",
        "wikis",
        share.alias("parent_share"),
    )


def edit_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of the edit history by wiki, type, bot flag and namespace."""
    return count_cube(EDITS.read(spark, data_dir))


def edits_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly activity over the full edit history in the dashboard's time zone."""
    return hourly_activity(EDITS.read(spark, data_dir))


def language_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the edit history by the site family and language parsed from server names."""
    return site_rollup(EDITS.read(spark, data_dir))
