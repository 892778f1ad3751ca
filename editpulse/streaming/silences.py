"""Raise inactivity alerts for wikis that stop sending, and resolve them when traffic resumes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    arrival_second,
    floor_to,
)
from editpulse.operators.spans import get_time_range
from editpulse.sources import replay
from editpulse.sources.tables import STREAM_RECORDS
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, run_writers

SILENCE_SECONDS = 5 * MINUTE


def silence_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the inactivity alerts table under `folder`; open alerts have a null `resumed_at`."""
    schema = "partition_key string, silent_from timestamp, resumed_at timestamp, records_before bigint"
    return VersionedTable(
        spark, f"{folder}/alerts", schema, keys=("partition_key", "silent_from")
    )


def _activity_intervals(
    records: DataFrame, key_state: DataFrame, silence_seconds: int
) -> DataFrame:
    """Return each key's activity intervals, each with the first arrival time of the next.

    An interval is either the key's entire prior history or one time bucket of new records. Buckets
    are too short to contain a gap over the threshold, and pre-aggregate even a hot key to one row
    per bucket before the shuffle.
    """
    buckets = records.groupBy(
        "partition_key", floor_to(arrival_second(), silence_seconds)
    ).agg(
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.count("*").alias("records"),
    )
    prior_intervals = key_state.withColumn("first_seen", F.col("last_seen"))
    key_window = Window.partitionBy("partition_key").orderBy("last_seen", "first_seen")
    cumulative_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    intervals = buckets.select(*prior_intervals.columns).union(prior_intervals)
    return intervals.select(
        "partition_key",
        "last_seen",
        F.lead("first_seen").over(key_window).alias("next_seen"),
        F.sum("records").over(cumulative_window).alias("records"),
    )


def watch_for_silences(
    records: DataFrame,
    folder: str,
    settings: StreamSettings,
    silence_seconds: int = SILENCE_SECONDS,
) -> None:
    """Maintain alerts for partition keys that are inactive for more than `silence_seconds`.

    The latest arrival across all keys is used as the current time, so an alert fires without
    waiting for the inactive key's next record. Assumes micro-batches are in arrival order.
    """
    spark = records.sparkSession
    alerts = silence_table(spark, folder)
    schema = "partition_key string, last_seen timestamp, records bigint"
    state_table = VersionedTable(
        spark, f"{folder}/keys", schema, keys=("partition_key",)
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Key state is committed last, so a matching batch ID means this batch already completed.
        if state_table.last_commit().notes.get("epoch") == batch_id:
            return
        intervals = _activity_intervals(
            batch_df, state_table.read(), silence_seconds
        ).persist()
        try:
            now_micros = F.lit(get_time_range(intervals, "last_seen").last_micros)
            gap_micros = F.coalesce(
                F.unix_micros("next_seen"), now_micros
            ) - F.unix_micros("last_seen")
            silences = intervals.filter(
                gap_micros > silence_seconds * MICROS_PER_SECOND
            ).select(
                "partition_key",
                F.col("last_seen").alias("silent_from"),
                F.col("next_seen").alias("resumed_at"),
                F.col("records").alias("records_before"),
            )
            alerts.upsert(silences.hint("rebalance"), batch_id)
            latest_state = intervals.filter(F.col("next_seen").isNull())
            state_table.replace(latest_state.hint("rebalance"), epoch=batch_id)
        finally:
            intervals.unpersist()

    alerts.claim(settings.checkpoint)
    writer = records.select("partition_key", "arrived_at").writeStream.foreachBatch(
        update_alerts
    )
    run_writers(spark, {"silences": writer}, settings)


def stream_wiki_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained stream with one restart and return the stored inactivity alerts."""
    scratch_dir = new_scratch_path(spark, "silences")
    for source in replay.replay_in_two_batches(STREAM_RECORDS.read(spark, data_dir)):
        watch_for_silences(
            source.read(), scratch_dir, StreamSettings(f"{scratch_dir}/checkpoint")
        )
    return silence_table(spark, scratch_dir).read()
