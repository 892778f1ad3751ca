"""End-to-end pipeline: feed, stream, raw history, batch views, live counts, merged ranking."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import timestamp_literal
from editpulse.operators.ranking import with_row_number
from editpulse.operators.spans import get_time_range
from editpulse.plans.batch_views import read_view, run_batch_layer
from editpulse.schemas import STREAM_RECORD_SCHEMA
from editpulse.serving.lists import merged_sort_order, union_with_source
from editpulse.sources import replay
from editpulse.sources.epochs import get_latest_counts, read_epochs
from editpulse.sources.stream import StreamSource
from editpulse.sources.tables import FEED_LINES
from editpulse.storage.parquet import read_table
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.ingestion import publish_feed
from editpulse.streaming.landing import land_records
from editpulse.streaming.runner import StreamSettings
from editpulse.streaming.speed_layer import run_speed_layer

log = logging.getLogger(__name__)


class RecordCountMismatchError(RuntimeError):
    """Raised when record counts differ between layers."""


@dataclass(frozen=True)
class Deployment:
    """A pipeline deployment with all of its layers stored under `root`."""

    spark: SparkSession
    root: str

    @property
    def views(self) -> str:
        """Path to the all-time batch views."""
        return f"{self.root}/views"

    @property
    def epochs(self) -> str:
        """Path to the live counts."""
        return f"{self.root}/epochs"

    def catch_up(self, lines: DataFrame) -> int:
        """Process new feed lines through every layer and return the all-time record count.

        Each streaming step has its own checkpoint, so reruns are idempotent.
        """
        stream = StreamSource(self.spark, f"{self.root}/stream")
        history_path = f"{self.root}/history"
        scan_metrics = Observation()
        publish_feed(lines, stream.location, self._settings("ingestion"))
        land_records(
            stream.read(),
            history_path,
            f"{self.root}/set-aside",
            self._settings("landing"),
        )
        batch_count = run_batch_layer(
            self.spark, history_path, self.views, scan_metrics
        )
        run_speed_layer(stream, self.epochs, self._settings("speed"), "earliest")

        published_count = read_table(
            self.spark, stream.location, STREAM_RECORD_SCHEMA
        ).count()
        # Spark prunes an empty scan from the plan, along with its observation.
        landed_count = scan_metrics.get["lines"] if batch_count else 0
        if not published_count == landed_count == batch_count:
            raise RecordCountMismatchError(
                f"published {published_count}, landed {landed_count}, counted {batch_count}"
            )
        log.info("All layers agree on %d records", batch_count)
        return batch_count

    def ranking(self, window_end: int) -> DataFrame:
        """Rank all-time counts together with the live counts for `window_end` (epoch seconds)."""
        epochs = read_epochs(self.spark, self.epochs)
        live_counts = get_latest_counts(
            epochs.filter(F.col("window_end") == timestamp_literal(window_end))
        )
        batch_counts = read_view(self.spark, self.views, "domain_counts")
        ranked = with_row_number(
            union_with_source(batch_counts, live_counts), merged_sort_order()
        )
        return ranked.select("source", "wiki", "total_edits", "rank")

    def _settings(self, job_name: str) -> StreamSettings:
        return StreamSettings(f"{self.root}/checkpoints/{job_name}")


def feed_to_serving_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retained feed through all layers and rank the wikis as of its last minute."""
    deployment = Deployment(spark, new_scratch_path(spark, "deployment"))
    deployment.catch_up(replay.replay_single_batch(spark, data_dir, FEED_LINES).read())
    return deployment.ranking(
        get_time_range(FEED_LINES.read(spark, data_dir), "received_at").last_minute
    )
