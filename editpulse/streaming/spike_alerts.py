"""Raise alerts for pages whose edit rate far exceeds their historical baseline."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.analytics.history import to_edit_counts, history_seconds, page_history
from editpulse.functions.records import has_page_key
from editpulse.functions.times import MINUTE, SLIDE_SECONDS, WINDOW_SECONDS
from editpulse.operators.joins import prefilter
from editpulse.operators.spans import get_time_range
from editpulse.schemas import PAGE_KEYS
from editpulse.sources import replay
from editpulse.sources.payloads import apply_watermark, decode_with_event_time
from editpulse.sources.tables import EDITS, STREAM_RECORDS
from editpulse.storage.parquet import read_table, replace_table
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path
from editpulse.streaming.runner import StreamSettings, for_each_epoch

BASELINE_SCHEMA = (
    "wiki string, title string, history_edits bigint, expected double, page_hash bigint"
)

# Maximum number of pages to look up by hash. Larger lookups would read most files anyway.
MAX_LOOKUPS = 1_000

# Spark pushes IN lists up to this size down to Parquet as equality filters, longer ones as a range.
_VALUES_PER_LIST = 10

BLOCK_SECONDS = 10 * MINUTE


def alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the spike alerts table, with one row per window and page."""
    schema = (
        "window_start timestamp, wiki string, title string, "
        "edit_count bigint, history_edits bigint, expected double"
    )
    return VersionedTable(spark, path, schema, keys=("window_start", *PAGE_KEYS))


def store_baseline(edits: DataFrame, before: int, path: str) -> None:
    """Write each page's edit count prior to Unix time `before` and its `expected` edits per window.

    The table is sorted by page hash so that point lookups can skip almost all other data.
    """
    edit_counts = to_edit_counts(edits)
    expected = F.try_divide(
        WINDOW_SECONDS * F.col("history_edits"), history_seconds(edit_counts, before)
    )
    baseline = page_history(edit_counts, before).withColumn("expected", expected)
    replace_table(
        baseline.withColumn("page_hash", F.xxhash64(*PAGE_KEYS)).orderBy("page_hash"),
        path,
    )


def lookup_baseline(pages: DataFrame, path: str) -> DataFrame:
    """Read the baseline rows at `path` for `pages`, possibly with a few false positives.

    `pages` should be stored or cached, as it may be evaluated more than once.
    """
    baseline = read_table(pages.sparkSession, path, BASELINE_SCHEMA)
    hashes = [
        row[0]
        for row in pages.select(F.xxhash64(*PAGE_KEYS)).distinct().take(MAX_LOOKUPS + 1)
    ]
    if len(hashes) > MAX_LOOKUPS:
        return prefilter(baseline, pages, PAGE_KEYS)
    hash_chunks = (
        hashes[i : i + _VALUES_PER_LIST]
        for i in range(0, len(hashes), _VALUES_PER_LIST)
    )
    return baseline.filter(
        reduce(or_, map(F.col("page_hash").isin, hash_chunks), F.lit(False))
    )


def _block_counts(records: DataFrame) -> DataFrame:
    """Compute running `counts` per page for the windows that start in each ten-minute block.

    Each edit updates one or two state rows, compared with five if each window had its own row.
    """
    span_seconds = BLOCK_SECONDS - SLIDE_SECONDS + WINDOW_SECONDS
    block_window = F.window(
        "event_time", f"{span_seconds} seconds", f"{BLOCK_SECONDS} seconds"
    )
    edits = apply_watermark(
        decode_with_event_time(records, *PAGE_KEYS).filter(has_page_key())
    )
    offset = F.col("timestamp") - F.unix_seconds("block.start")
    count_exprs = [
        F.count_if(offset.between(start, start + WINDOW_SECONDS - 1))
        for start in range(0, BLOCK_SECONDS, SLIDE_SECONDS)
    ]
    blocks = edits.withColumn("block", block_window).groupBy("block", *PAGE_KEYS)
    # Drop the watermarked column, or a self-join would not reuse the cached micro-batch.
    return blocks.agg(F.array(*count_exprs).alias("counts")).select(
        F.unix_seconds("block.start").alias("block_start"), *PAGE_KEYS, "counts"
    )


def _windows_with_min_edits(blocks: DataFrame, min_edits: int) -> DataFrame:
    window_start = F.timestamp_seconds(
        F.col("block_start") + F.col("index") * SLIDE_SECONDS
    )
    return (
        blocks.filter(F.array_max("counts") >= min_edits)
        .select(
            "block_start",
            *PAGE_KEYS,
            F.posexplode("counts").alias("index", "edit_count"),
        )
        .filter(F.col("edit_count") >= min_edits)
        .select(window_start.alias("window_start"), *PAGE_KEYS, "edit_count")
    )


def watch_for_spikes(
    records: DataFrame,
    baseline_path: str,
    alerts: VersionedTable,
    settings: StreamSettings,
    min_edits: int = 5,
    min_factor: int = 100,
) -> None:
    """Alert once a page's window count reaches `min_edits` and `min_factor` times its baseline.

    The stored alert is updated with the latest count until the last window in its block closes.
    """

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        candidates = _windows_with_min_edits(batch_df, min_edits)
        with_baseline = candidates.join(
            lookup_baseline(candidates, baseline_path), list(PAGE_KEYS), "left"
        ).fillna(0)
        spikes = with_baseline.filter(
            F.col("edit_count") >= min_factor * F.col("expected")
        )
        alerts.upsert(spikes, batch_id)

    alerts.claim(settings.checkpoint)
    for_each_epoch(_block_counts(records), upsert_alerts, settings)


def stream_title_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained stream and return spike alerts, using prior history as the baseline."""
    scratch_dir = new_scratch_path(spark, "spikes")
    stream_start = get_time_range(STREAM_RECORDS.read(spark, data_dir)).first_minute
    store_baseline(EDITS.read(spark, data_dir), stream_start, f"{scratch_dir}/baseline")

    alerts = alert_table(spark, f"{scratch_dir}/alerts")
    records = replay.replay_single_batch(spark, data_dir, STREAM_RECORDS).read()
    watch_for_spikes(
        records,
        f"{scratch_dir}/baseline",
        alerts,
        StreamSettings(f"{scratch_dir}/checkpoint"),
    )
    return alerts.read()
