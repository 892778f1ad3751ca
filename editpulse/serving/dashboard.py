"""Dashboard panels and headline metrics, formatted for a page template."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.display import (
    DASHBOARD_ZONE,
    as_text,
    bar_percent,
    local_time_label,
    with_thousands,
)
from editpulse.operators.ranking import top_n_per_group
from editpulse.serving.lists import (
    LIST_SIZE,
    MERGED_SIZE,
    epoch_totals,
    history_totals,
    merged_sort_order,
    union_with_source,
)
from editpulse.sources.epochs import filter_by_epoch, latest_epoch, read_epoch_table

PANEL_SIZE = 12


def panels(history: DataFrame, live: DataFrame) -> DataFrame:
    """Build the rows of the `speed`, `batch` and `merged` panels, with labels and bar widths."""
    combined = union_with_source(history, live)
    # No panel needs more than the top MERGED_SIZE rows of either layer.
    top_wikis = top_n_per_group(combined, ["source"], MERGED_SIZE, merged_sort_order())
    window = Window.partitionBy("panel").orderBy(*merged_sort_order())
    ranked = top_wikis.withColumn(
        "panel", F.explode(F.array("source", F.lit("merged")))
    ).withColumns(
        {
            "rank": F.row_number().over(window),
            "greatest": F.max("total_edits").over(window),
        }
    )
    row_limit = F.when(F.col("panel") == "merged", MERGED_SIZE).otherwise(PANEL_SIZE)
    return ranked.filter(F.col("rank") <= row_limit).select(
        "panel",
        "rank",
        as_text("wiki").alias("wiki"),
        F.when(F.col("source") == "speed", "live").otherwise("history").alias("label"),
        F.col("total_edits").alias("edits"),
        with_thousands("total_edits").alias("edits_text"),
        bar_percent(F.col("total_edits"), F.col("greatest")).alias("bar_percent"),
    )


def headline_metrics(
    history: DataFrame, epochs: DataFrame, epoch: int, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    """Return one row of headline metrics as of `epoch`, even if either layer is empty.

    Metrics ending in `_shown` cover only the 15 listed wikis; the others cover all wikis.
    """
    by_wiki = filter_by_epoch(epochs, epoch).groupBy("wiki")
    totals = by_wiki.agg(
        F.sum("edit_count").alias("edits"), F.max("written_at").alias("written_at")
    )
    sort_key = F.struct(-F.col("edits"), F.col("wiki").isNull(), "wiki", "edits")
    live_metrics = F.struct(
        F.min(sort_key).alias("hottest"),
        F.count("edits").alias("active_wikis"),
        F.max("written_at").alias("updated"),
    )
    top_wikis = history.orderBy(F.desc("total_edits")).limit(LIST_SIZE)
    metrics = history.agg(
        F.zeroifnull(F.sum("total_edits")).alias("total_edits")
    ).withColumns(
        {
            "live": totals.agg(live_metrics).scalar(),
            "shown": top_wikis.agg(F.sum("total_edits")).scalar(),
        }
    )
    return metrics.select(
        F.lit(epoch).cast("bigint").alias("latest_epoch"),
        F.col("live.hottest.wiki").alias("hottest_wiki"),
        F.col("live.hottest.edits").alias("hottest_edits"),
        "live.active_wikis",
        F.least("live.active_wikis", F.lit(LIST_SIZE)).alias("active_wikis_shown"),
        "total_edits",
        F.zeroifnull("shown").alias("total_edits_shown"),
        local_time_label(F.col("live.updated"), zone).alias("updated_local"),
    )


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three ranked panels as of the latest epoch."""
    epochs = read_epoch_table(spark, data_dir)
    return panels(
        history_totals(spark, data_dir), epoch_totals(epochs, latest_epoch(epochs))
    )


def dashboard_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headline and health metrics as of the latest epoch."""
    epochs = read_epoch_table(spark, data_dir)
    return headline_metrics(
        history_totals(spark, data_dir), epochs, latest_epoch(epochs)
    )
