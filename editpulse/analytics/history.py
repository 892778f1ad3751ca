"""Historical edit counts per page, used as the baseline for live activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import has_page_key
from editpulse.functions.times import event_time_in_range
from editpulse.operators.ranking import top_n_per_group
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS

ARTICLE_NAMESPACE = 0


def to_edit_counts(edits: DataFrame) -> DataFrame:
    """Convert edits to count rows: a page key, a start `timestamp` and a number of `edits`."""
    return edits.select(*PAGE_KEYS, "timestamp", F.lit(1).alias("edits"))


def page_history(edit_counts: DataFrame, cutoff: int) -> DataFrame:
    """Sum each page's edits before `cutoff` (epoch seconds) as `history_edits`."""
    prior_counts = edit_counts.filter(has_page_key() & event_time_in_range(1, cutoff))
    return prior_counts.groupBy(*PAGE_KEYS).agg(F.sum("edits").alias("history_edits"))


def history_seconds(edit_counts: DataFrame, cutoff: int) -> Column:
    """Return the seconds from the earliest valid timestamp to `cutoff` (epoch seconds)."""
    return (
        cutoff
        - edit_counts.filter(F.col("timestamp") > 0).agg(F.min("timestamp")).scalar()
    )


def top_articles(edits: DataFrame, top_n: int = 15) -> DataFrame:
    """Return each wiki's most edited articles, with their share of its total article edits."""
    article_edits = edits.filter(
        has_page_key() & (F.col("namespace") == ARTICLE_NAMESPACE)
    )
    page_counts = article_edits.groupBy(*PAGE_KEYS).agg(
        F.count("*").alias("total_edits"), F.count_if("bot").alias("bot_edits")
    )
    top_pages = top_n_per_group(
        page_counts, ["wiki"], top_n, [F.desc("total_edits"), "title"]
    )
    running_total = F.sum("total_edits").over(
        Window.partitionBy("wiki").orderBy("rank")
    )
    return top_pages.join(article_edits.groupBy("wiki").count(), "wiki").select(
        "wiki",
        "rank",
        "title",
        "total_edits",
        "bot_edits",
        (F.col("total_edits") / F.col("count")).alias("share"),
        (running_total / F.col("count")).alias("running_share"),
    )


def top_titles_per_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most edited articles per wiki over the full edit history."""
    return top_articles(EDITS.read(spark, data_dir))
