"""Commands for the ingestion, batch, speed and serving layers."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from editpulse.cli.options import (
    EDITS,
    EPOCHS,
    FEED,
    HISTORY,
    MAX_LEAD,
    OUTPUT,
    PAGE_VIEW,
    QUARANTINE,
    RETAINED,
    SERVICE,
    STREAM,
    VIEWS,
    CommandRegistry,
    Option,
    read_edits,
    feed_of,
    location,
    pairs,
    read_retained_records,
    run_streaming_job,
    build_stream_source,
)
from editpulse.functions.display import DASHBOARD_ZONE
from editpulse.functions.times import WINDOW_SECONDS
from editpulse.operators.spans import get_time_range
from editpulse.plans.batch_views import run_batch_layer
from editpulse.plans.end_to_end import Deployment
from editpulse.serving.catalog import register_tables
from editpulse.serving.snapshot import publish_dashboard
from editpulse.serving.trending import page_view, trending_pages
from editpulse.sources.stream import STARTING_POSITIONS
from editpulse.sources.typed_history import filter_by_arrival_time
from editpulse.storage.parquet import replace_table
from editpulse.streaming.ingestion import publish_feed
from editpulse.streaming.landing import land_records
from editpulse.streaming.recording import record_history
from editpulse.streaming.speed_layer import run_speed_layer

commands = CommandRegistry()


@commands.taking(
    *FEED,
    location("--stream", "folder to publish to, or a topic if Kafka options are given"),
    pairs(
        "--kafka-option",
        "an option for the Kafka sink, such as kafka.bootstrap.servers",
    ),
    *SERVICE,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed's events as edit records, keyed by wiki."""
    kafka_options = dict(args.kafka_option) or None
    run_streaming_job(
        args,
        partial(
            publish_feed, feed_of(spark, args), args.stream, kafka_options=kafka_options
        ),
    )


@commands.taking(*STREAM, HISTORY, QUARANTINE, *SERVICE)
def land(spark: SparkSession, args: Namespace) -> None:
    """Append stream payloads to the raw history, partitioned by arrival date."""
    run_streaming_job(
        args,
        partial(
            land_records,
            build_stream_source(spark, args).read(),
            args.history,
            args.quarantine,
        ),
    )


@commands.taking(*STREAM, EDITS, *SERVICE)
def record(spark: SparkSession, args: Namespace) -> None:
    """Append stream records to the typed history, partitioned by arrival date."""
    run_streaming_job(
        args,
        partial(record_history, build_stream_source(spark, args).read(), args.edits),
    )


@commands.taking(HISTORY, VIEWS)
def batch(spark: SparkSession, args: Namespace) -> None:
    """Recompute the four all-time views from the raw history."""
    run_batch_layer(spark, args.history, args.views)


@commands.taking(
    *STREAM,
    EPOCHS,
    Option(
        "--start",
        choices=STARTING_POSITIONS,
        default="latest",
        help="on the first start",
    ),
    MAX_LEAD,
    *SERVICE,
)
def speed(spark: SparkSession, args: Namespace) -> None:
    """Count edits per wiki in sliding five-minute windows and write each epoch's changes."""
    job = partial(run_speed_layer, build_stream_source(spark, args), args.epochs)
    run_streaming_job(
        args, partial(job, starting_position=args.start, max_lead_seconds=args.max_lead)
    )


@commands.taking(Option("--database", default="editpulse"), VIEWS, EPOCHS)
def catalog(spark: SparkSession, args: Namespace) -> None:
    """Register the views and epochs as external tables, and discover new epoch partitions."""
    register_tables(spark, args.database, args.views, args.epochs)


@commands.taking(
    VIEWS,
    EPOCHS,
    OUTPUT,
    Option("--epoch", type=int, help="the epoch to show; by default the newest"),
    Option("--zone", default=DASHBOARD_ZONE, help="time zone of the dashboard's clock"),
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's lists, panels and summary metrics as JSON files."""
    publish_dashboard(
        spark, args.views, args.epochs, args.output, args.epoch, args.zone
    )


@commands.taking(
    RETAINED,
    EDITS,
    PAGE_VIEW,
    OUTPUT,
    Option(
        "--now",
        type=int,
        metavar="SECOND",
        help="Unix time; by default the newest minute",
    ),
    MAX_LEAD,
)
def trending(spark: SparkSession, args: Namespace) -> None:
    """Rank pages edited in the last five minutes and compare each with its long-term rate."""
    records = read_retained_records(spark, args)
    now = get_time_range(records).last_minute if args.now is None else args.now
    if args.max_lead is not None:
        records = filter_by_arrival_time(records, now - WINDOW_SECONDS - args.max_lead)
    view = page_view(spark, args.page_view)
    replace_table(
        trending_pages(records, read_edits(spark, args), view, now), args.output
    )


@commands.taking(*FEED, location("--root", "folder under which all layers are kept"))
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process new feed lines through every layer, and check that no record was lost."""
    deployment = Deployment(spark, args.root)
    deployment.catch_up(feed_of(spark, args))
    publish_dashboard(
        spark, deployment.views, deployment.epochs, f"{args.root}/dashboard"
    )
