"""Cluster wikis by their distribution of edits over the hours of the day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import is_non_empty
from editpulse.functions.times import event_time_in_range, utc_hour_of_day
from editpulse.operators.spans import get_time_range
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

HOURS = range(24)
MIN_EDITS = 24
SEEDS = range(10)


def daily_profiles(edits: DataFrame, cutoff: int) -> DataFrame:
    """Compute each wiki's share of edits per UTC hour of day, before `cutoff` (epoch seconds).

    Wikis with fewer than `MIN_EDITS` edits before the cutoff are excluded.
    """
    hourly_counts = (
        edits.filter(is_non_empty("wiki") & event_time_in_range(1, cutoff))
        .groupBy("wiki", utc_hour_of_day("timestamp").alias("hour"))
        .count()
    )
    wiki_stats = hourly_counts.groupBy("wiki").agg(
        F.sum("count").alias("total_edits"),
        F.min_by("hour", F.struct(-F.col("count"), "hour")).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("per_hour"),
    )
    profile = F.transform(
        F.lit(list(HOURS)),
        lambda hour: F.zeroifnull(F.try_element_at("per_hour", hour))
        / F.col("total_edits"),
    )
    return wiki_stats.filter(F.col("total_edits") >= MIN_EDITS).select(
        "wiki", "total_edits", "peak_hour", profile.alias("profile")
    )


def _with_cluster(profiles: DataFrame, n_clusters: int) -> DataFrame:
    effective_k = profiles.select("profile").distinct().limit(n_clusters).count()
    if effective_k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # A poor initialisation can leave a cluster empty; if so, retry with the next seed.
    for seed in SEEDS:
        kmeans = KMeans(
            k=effective_k, predictionCol="cluster", maxIter=100, tol=1e-6, seed=seed
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            break
    return model.transform(points).drop("features")


def cluster_daily_profiles(
    edits: DataFrame, cutoff: int, n_clusters: int = 4
) -> DataFrame:
    """Cluster wiki profiles with k-means and add each wiki's `distance` to its centroid."""
    clustered = _with_cluster(
        materialize(daily_profiles(edits, cutoff), "profiles"), n_clusters
    )
    centroid = F.array(*[F.avg(F.get("profile", hour)) for hour in HOURS]).alias("mean")
    # Small enough to broadcast: one row per cluster.
    centroids = F.broadcast(clustered.groupBy("cluster").agg(centroid))
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda total, term: total + term)
    )
    return clustered.join(centroids, "cluster").select(
        "wiki", "total_edits", "peak_hour", "cluster", distance.alias("distance")
    )


def wiki_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wikis into four clusters by daily edit profile, using the history's complete days."""
    edits = EDITS.read(spark, data_dir)
    return cluster_daily_profiles(edits, get_time_range(edits).last_midnight)
