"""Commands that consume the live stream, each maintaining one table or list of alerts."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from editpulse.cli.options import (
    FEED,
    MAX_LEAD,
    OUTPUT,
    SERVICE,
    STREAM,
    CommandRegistry,
    Option,
    feed_of,
    location,
    run_streaming_job,
    build_stream_source,
)
from editpulse.sources.payloads import is_future_dated, with_timestamp
from editpulse.streaming.active_editors import active_editors_table, keep_audiences
from editpulse.streaming.feed_replays import drop_replays
from editpulse.streaming.followups import SALT_BUCKETS, new_page_followups
from editpulse.streaming.leaderboard import keep_leaderboard
from editpulse.streaming.page_state import keep_page_states, page_state_table
from editpulse.streaming.page_windows import page_window_counts
from editpulse.streaming.runner import append_to_parquet
from editpulse.streaming.running_totals import keep_totals, totals_table
from editpulse.streaming.sessions import editor_sessions
from editpulse.streaming.silences import watch_for_silences
from editpulse.streaming.spike_alerts import alert_table, watch_for_spikes

commands = CommandRegistry()

MONITOR_OPTIONS = (*STREAM, MAX_LEAD, OUTPUT, *SERVICE)


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    records = build_stream_source(spark, args).read()
    if args.max_lead is None:
        return records
    return (
        with_timestamp(records)
        .filter(~is_future_dated(args.max_lead))
        .drop("timestamp")
    )


@commands.taking(*FEED, OUTPUT, *SERVICE)
def watch_feed(spark: SparkSession, args: Namespace) -> None:
    """Append feed events, dropping duplicates replayed after a reconnect."""
    run_streaming_job(args, partial(drop_replays, feed_of(spark, args), args.output))


@commands.taking(*MONITOR_OPTIONS)
def watch_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain all-time counts by wiki, type and bot flag."""
    totals = totals_table(spark, args.output)
    run_streaming_job(args, partial(keep_totals, _read_records(spark, args), totals))


@commands.taking(*MONITOR_OPTIONS)
def watch_leaders(spark: SparkSession, args: Namespace) -> None:
    """Maintain a leaderboard of the top 15 wikis by edit count in each window."""
    run_streaming_job(
        args, partial(keep_leaderboard, _read_records(spark, args), args.output)
    )


@commands.taking(*MONITOR_OPTIONS)
def watch_audiences(spark: SparkSession, args: Namespace) -> None:
    """Maintain approximate distinct editor and title counts per window and wiki."""
    active_editors = active_editors_table(spark, args.output)
    run_streaming_job(
        args, partial(keep_audiences, _read_records(spark, args), active_editors)
    )


@commands.taking(*MONITOR_OPTIONS)
def watch_pages(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each page's latest change."""
    page_states = page_state_table(spark, args.output)
    run_streaming_job(
        args, partial(keep_page_states, _read_records(spark, args), page_states)
    )


@commands.taking(*MONITOR_OPTIONS)
def watch_page_windows(spark: SparkSession, args: Namespace) -> None:
    """Append each page's five-minute counts as their windows close."""
    window_counts = page_window_counts(_read_records(spark, args))
    run_streaming_job(args, partial(append_to_parquet, window_counts, args.output))


@commands.taking(*MONITOR_OPTIONS)
def watch_sessions(spark: SparkSession, args: Namespace) -> None:
    """Append each account's editing sessions as they close."""
    sessions = editor_sessions(_read_records(spark, args))
    run_streaming_job(args, partial(append_to_parquet, sessions, args.output))


@commands.taking(
    *MONITOR_OPTIONS,
    Option(
        "--salts",
        type=int,
        default=SALT_BUCKETS,
        help="tasks per page; keep it for a checkpoint",
    ),
)
def watch_followups(spark: SparkSession, args: Namespace) -> None:
    """Append edits made by other users within five minutes of a page's creation."""
    followups = new_page_followups(_read_records(spark, args), salts=args.salts)
    run_streaming_job(args, partial(append_to_parquet, followups, args.output))


@commands.taking(
    location("--baseline", "the output of spike-baseline"), *MONITOR_OPTIONS
)
def watch_spikes(spark: SparkSession, args: Namespace) -> None:
    """Alert on pages whose edit rate is far above their baseline."""
    alerts = alert_table(spark, args.output)
    run_streaming_job(
        args,
        partial(watch_for_spikes, _read_records(spark, args), args.baseline, alerts),
    )


@commands.taking(*MONITOR_OPTIONS)
def watch_silences(spark: SparkSession, args: Namespace) -> None:
    """Alert on wikis with no events for more than five minutes."""
    run_streaming_job(
        args, partial(watch_for_silences, _read_records(spark, args), args.output)
    )
