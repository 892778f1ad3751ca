"""Analytics for human and bot editors: edit velocity, retention and cross-wiki overlap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import null_if_empty, is_human_edit, is_non_empty
from editpulse.functions.times import WINDOW_SECONDS, has_event_time, utc_date
from editpulse.operators.overlap import find_most_similar_groups
from editpulse.operators.ranking import with_rank
from editpulse.operators.skew import transform_by_key
from editpulse.operators.sliding import trailing_counts
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize


def _peak_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the maximum `recent_edits` and the time it was first reached."""
    peak_time = F.min_by("timestamp", F.struct(-F.col("recent_edits"), "timestamp"))
    return F.max("recent_edits").alias("peak_edits"), F.timestamp_seconds(
        peak_time
    ).alias("peak_at")


def _profiles(records: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user").orderBy("timestamp")
    running_count = F.count("*").over(
        user_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.count("*").over(
        user_window.rangeBetween(Window.unboundedPreceding, -WINDOW_SECONDS)
    )
    return (
        records.distinct()
        .withColumn("recent_edits", running_count - expired_count)
        .groupBy("user")
        .agg(
            F.count("*").alias("total_edits"),
            F.count_if("bot").alias("bot_edits"),
            F.count_distinct("wiki").alias("wikis"),
            *_peak_aggregates(),
        )
    )


def _profiles_of_hot_accounts(records: DataFrame) -> DataFrame:
    """Compute the same result as `_profiles` from per-second counts partitioned by day."""
    per_second_counts = (
        records.distinct()
        .groupBy("user", "timestamp")
        .agg(F.count("*").alias("edits"), F.count_if("bot").alias("bot_edits"))
    )
    user_stats = (
        trailing_counts(per_second_counts, ["user"])
        .groupBy("user")
        .agg(
            F.sum("edits").alias("total_edits"),
            F.sum("bot_edits").alias("bot_edits"),
            *_peak_aggregates(),
        )
    )
    return user_stats.join(
        records.groupBy("user").agg(F.count_distinct("wiki").alias("wikis")), "user"
    )


def account_profiles(edits: DataFrame) -> DataFrame:
    """Compute each account's edit count, rank and five-minute peak; high peaks suggest automation."""
    records = edits.filter(is_non_empty("user") & has_event_time()).select(
        "record_id", "user", "timestamp", "bot", null_if_empty("wiki").alias("wiki")
    )
    profiles = transform_by_key(records, ["user"], _profiles, _profiles_of_hot_accounts)
    return with_rank(materialize(profiles, "account-profiles"), "total_edits")


def retention_cohorts(edits: DataFrame) -> DataFrame:
    """Compute day-N retention of human editors, with cohorts by UTC date of first edit."""
    human_edits = edits.filter(is_human_edit() & has_event_time())
    active_days = human_edits.select(
        "user", utc_date("timestamp").alias("day")
    ).distinct()
    cohorts = (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user"))
        )
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_since"))
        .agg(F.count("*").alias("active_editors"))
    )
    # Every member is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_editors").over(Window.partitionBy("cohort_date"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_editors") / cohort_size}
    )


def related_wikis(edits: DataFrame, size: int = 5) -> DataFrame:
    """Return the top `size` related wikis for each wiki, ranked by shared human editors."""
    human_edits = edits.filter(is_human_edit() & is_non_empty("wiki"))
    similar_wikis = find_most_similar_groups(
        human_edits.select("wiki", "user").toDF("group", "member"), size
    )
    return similar_wikis.withColumnsRenamed(
        {"group": "wiki", "other": "other_wiki", "shared": "shared_editors"}
    )


def editor_peak_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity profile of every account in the edit history."""
    return account_profiles(EDITS.read(spark, data_dir))


def editor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention for each cohort of new editors in the edit history."""
    return retention_cohorts(EDITS.read(spark, data_dir))


def wiki_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's top five related wikis by shared human editors."""
    return related_wikis(EDITS.read(spark, data_dir))
