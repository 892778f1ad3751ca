"""Idempotent commands that compact, update or repair stored tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from editpulse.analytics.frequency import edit_frequency
from editpulse.cli.options import (
    EDITS,
    EPOCHS,
    HISTORY,
    OUTPUT,
    PAGE_VIEW,
    QUARANTINE,
    RETAINED,
    CommandRegistry,
    Option,
    read_edits,
    location,
    read_retained_records,
)
from editpulse.estimates.distinct import store_daily_editor_sketches
from editpulse.estimates.known_pages import known_pages_table, store_known_pages
from editpulse.estimates.page_counts import store_page_counts
from editpulse.functions.times import date_to_epoch_seconds
from editpulse.plans import (
    backfill,
    batch_views,
    compaction,
    deduplication,
    incremental,
)
from editpulse.plans.restatement import publish_daily_counts, restate_late_days
from editpulse.quality.live_counts import find_miscounted_windows
from editpulse.serving.current_counts import upsert_counts
from editpulse.serving.retention import archive_old_windows
from editpulse.serving.trending import update_page_view, page_view
from editpulse.sources.epochs import get_latest_counts, read_epoch, read_epochs
from editpulse.sources.raw_history import read_raw_files
from editpulse.sources.typed_history import filter_by_arrival_time
from editpulse.storage.parquet import replace_table
from editpulse.storage.versioned import VersionedTable
from editpulse.streaming.spike_alerts import store_baseline

commands = CommandRegistry()


def _date_option(flag: str, help_text: str, required: bool = True) -> Option:
    kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return Option(flag, required=required, help=help_text, **kwargs)


@commands.taking(
    HISTORY, _date_option("--day", "by default all", required=False), OUTPUT, QUARANTINE
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the raw history, or one day of it, as typed Parquet partitioned by date."""
    raw_files = read_raw_files(spark, args.history, args.day)
    compaction.compact(
        raw_files, args.output, args.quarantine, keep_other_dates=bool(args.day)
    )


@commands.taking(EDITS, OUTPUT, QUARANTINE)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated history with one row per event."""
    deduplication.deduplicate(read_edits(spark, args), args.output, args.quarantine)


@commands.taking(
    HISTORY,
    _date_option("--first", "first date"),
    _date_option("--last", "last date"),
    OUTPUT,
)
def count_days(spark: SparkSession, args: Namespace) -> None:
    """Count records per day and wiki in a range of raw history partitions."""
    replace_table(
        batch_views.daily_counts(spark, args.history, args.first, args.last),
        args.output,
    )


@commands.taking(
    EDITS, _date_option("--day", "a UTC date of arrival; it may still be open"), OUTPUT
)
def merge_day(spark: SparkSession, args: Namespace) -> None:
    """Merge a day into the all-time counts, first backfilling anything earlier runs missed."""
    view = incremental.counts_table(spark, args.output)
    edits = read_edits(spark, args)
    merged_days = incremental.get_merged_days(view)
    pending_edits = (
        filter_by_arrival_time(edits, date_to_epoch_seconds(max(merged_days)))
        if merged_days
        else edits
    )
    incremental.merge_days_before(view, pending_edits, args.day)
    incremental.merge_day(view, edits, args.day)


@commands.taking(EDITS, OUTPUT)
def publish_days(spark: SparkSession, args: Namespace) -> None:
    """Store daily counts per wiki as of the end of each day."""
    publish_daily_counts(read_edits(spark, args), args.output)


@commands.taking(EDITS, OUTPUT)
def restate_days(spark: SparkSession, args: Namespace) -> None:
    """Restate the published daily counts affected by late-arriving edits."""
    restate_late_days(read_edits(spark, args), args.output)


@commands.taking(EDITS, OUTPUT)
def backfill_windows(spark: SparkSession, args: Namespace) -> None:
    """Recompute sliding window counts over the full history, including late-arriving edits."""
    backfill.backfill_window_counts(read_edits(spark, args), args.output)


@commands.taking(
    RETAINED,
    EPOCHS,
    Option(
        "--only", type=int, nargs="+", metavar="EPOCH", help="by default all with rows"
    ),
    Option(
        "--first-minute",
        type=int,
        metavar="SECOND",
        help="Unix time at which epoch 0 began",
    ),
)
def rebuild_epochs(spark: SparkSession, args: Namespace) -> None:
    """Rebuild missing epoch partitions from the retained stream."""
    records = read_retained_records(spark, args)
    backfill.rebuild_epochs(records, args.epochs, args.only, args.first_minute)


@commands.taking(
    EPOCHS, Option("--epoch", type=int, help="by default all epochs"), OUTPUT
)
def fold_epochs(spark: SparkSession, args: Namespace) -> None:
    """Upsert epochs into the current counts table, keyed by window and wiki."""
    if args.epoch is None:
        upsert_counts(read_epochs(spark, args.epochs), args.output)
    else:
        upsert_counts(read_epoch(spark, args.epochs, args.epoch), args.output)


@commands.taking(
    EPOCHS,
    Option(
        "--cutoff",
        type=int,
        metavar="SECOND",
        help="Unix time; by default the last full hour",
    ),
    OUTPUT,
)
def archive_epochs(spark: SparkSession, args: Namespace) -> None:
    """Archive the latest counts of old windows, then print the epoch files that can be deleted."""
    epochs = read_epochs(spark, args.epochs).withColumn(
        "file_path", F.input_file_name()
    )
    file_actions = archive_old_windows(epochs, args.output, args.cutoff)
    for row in file_actions.filter(F.col("action") == "removed").toLocalIterator():
        print(row.file_path)


@commands.taking(EPOCHS, EDITS, OUTPUT)
def check_live(spark: SparkSession, args: Namespace) -> None:
    """Reconcile live counts with the typed history and write the mismatched windows."""
    live_counts = get_latest_counts(read_epochs(spark, args.epochs))
    replace_table(
        find_miscounted_windows(live_counts, read_edits(spark, args)), args.output
    )


@commands.taking(
    EDITS,
    _date_option("--before", "the first UTC date of arrival to leave out"),
    PAGE_VIEW,
)
def condense_pages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally add new days to the page view to keep the trending command fast."""
    view = page_view(spark, args.page_view)
    update_page_view(view, read_edits(spark, args), date_to_epoch_seconds(args.before))


@commands.taking(EDITS, OUTPUT)
def page_history(spark: SparkSession, args: Namespace) -> None:
    """Store each page's all-time edit count, rate and typical interval between edits."""
    replace_table(edit_frequency(read_edits(spark, args)), args.output)


@commands.taking(
    EDITS, _date_option("--before", "the UTC date at whose start history ends"), OUTPUT
)
def spike_baseline(spark: SparkSession, args: Namespace) -> None:
    """Store the usual edit rate of each page, for watch-spikes."""
    store_baseline(
        read_edits(spark, args), date_to_epoch_seconds(args.before), args.output
    )


@commands.taking(EDITS, OUTPUT)
def summarise(spark: SparkSession, args: Namespace) -> None:
    """Store the history's sketches: daily editors, edits per page, and known pages."""
    edits = read_edits(spark, args)
    store_daily_editor_sketches(edits, f"{args.output}/daily-editors")
    store_page_counts(edits, f"{args.output}/page-counts")
    store_known_pages(edits, known_pages_table(spark, f"{args.output}/known-pages"))


@commands.taking(
    location("--table", "folder of a table that is merged or upserted by version")
)
def list_expired(spark: SparkSession, args: Namespace) -> None:
    """Print the directories of superseded table versions that are no longer needed."""
    for version_dir in VersionedTable(
        spark, args.table, columns="", keys=()
    ).superseded_folders():
        print(version_dir)
