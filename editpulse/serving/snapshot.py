"""Export of the dashboard data as static JSON files that any web server or bucket can serve."""

import json

from pyspark.sql import SparkSession

from editpulse.functions.display import DASHBOARD_ZONE
from editpulse.plans.batch_views import read_view
from editpulse.serving.dashboard import headline_metrics, panels
from editpulse.serving.health import live_status
from editpulse.serving.lists import epoch_totals, build_json_rows, publish_json
from editpulse.sources.epochs import latest_stored_epoch, read_epoch
from editpulse.storage import files


def publish_dashboard(
    spark: SparkSession,
    views_dir: str,
    epochs_dir: str,
    output_dir: str,
    epoch: int | None = None,
    zone: str = DASHBOARD_ZONE,
) -> int:
    """Write the JSON files `speed`, `batch`, `panels`, `headline` and `health`; return the epoch.

    Reads only the per-wiki view and one epoch directory, by default the latest, so a refresh
    stays cheap as the history grows.
    """
    if epoch is None:
        epoch = latest_stored_epoch(spark, epochs_dir)
    history = read_view(spark, views_dir, "domain_counts")
    epoch_rows = read_epoch(spark, epochs_dir, epoch)
    live = epoch_totals(epoch_rows, epoch)

    publish_json(build_json_rows(history, live), output_dir)
    # Safe to collect: the three panels total at most 44 rows, which sort by panel and then rank.
    documents = {
        "panels": [row.asDict() for row in sorted(panels(history, live).collect())],
        "headline": headline_metrics(history, epoch_rows, epoch, zone).first().asDict(),
        "health": live_status(epoch_rows, epoch, zone).first().asDict(),
    }
    for name, document in documents.items():
        files.write_text(spark, f"{output_dir}/{name}.json", json.dumps(document))
    return epoch
