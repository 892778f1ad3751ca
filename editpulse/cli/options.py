"""Command registration and shared CLI options."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from editpulse.schemas import STREAM_RECORD_SCHEMA
from editpulse.sources.feed import read_feed
from editpulse.sources.stream import BROKERS, StreamSource
from editpulse.sources.typed_history import read_history
from editpulse.streaming.runner import EPOCH_SECONDS, StreamSettings, run_with_restarts

Job = Callable[[SparkSession, Namespace], None]


class Option:
    """The arguments of one `add_argument` call."""

    def __init__(self, flag: str, **kwargs: Any) -> None:
        self.flag = flag
        self.details = kwargs


class Command(NamedTuple):
    """A subcommand and its handler."""

    name: str
    help: str
    options: tuple[Option, ...]
    run: Job


class CommandRegistry(list[Command]):
    """The commands registered by one module."""

    def taking(self, *options: Option) -> Callable[[Job], Job]:
        """Return a decorator that registers a command using the function's name and docstring."""

        def register(job: Job) -> Job:
            self.append(
                Command(job.__name__.replace("_", "-"), job.__doc__, options, job)
            )
            return job

        return register


def key_value(text: str) -> tuple[str, str]:
    """Parse an argument of the form KEY=VALUE."""
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def location(flag: str, help_text: str) -> Option:
    """Build a required option for a path on any file system accessible to Spark."""
    return Option(flag, required=True, metavar="PATH", help=help_text)


def pairs(flag: str, help_text: str) -> Option:
    """Build a repeatable KEY=VALUE option."""
    return Option(
        flag,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


EDITS = location("--edits", "Parquet table of the typed history")
EPOCHS = location("--epochs", "folder that holds one folder per epoch of live counts")
HISTORY = location("--history", "root of the raw history's year=/month=/day= folders")
OUTPUT = location("--output", "folder of the result")
PAGE_VIEW = location("--page-view", "folder of the condensed history of each page")
QUARANTINE = location("--quarantine", "folder for the input that cannot be used")
RETAINED = location("--stream", "folder of retained stream records")
VIEWS = location("--views", "folder of the four all-time views")

MAX_LEAD = Option(
    "--max-lead",
    type=int,
    metavar="SECONDS",
    help="ignore edits timed this far after arrival",
)

FEED = (
    location("--feed", "folder in which feed lines appear"),
    Option("--feed-format", choices=("parquet", "text"), default="parquet"),
)
STREAM = (
    location("--stream", "folder of stream records, or the stream's name on a broker"),
    Option("--stream-format", choices=("parquet", *BROKERS), default="parquet"),
    pairs("--stream-option", "an option for the stream's connector"),
)
SERVICE = (
    location("--checkpoint", "durable folder for the job's position and state"),
    Option(
        "--every",
        type=int,
        default=EPOCH_SECONDS,
        metavar="SECONDS",
        help="epoch length",
    ),
    Option(
        "--once", action="store_true", help="process what has arrived so far, then end"
    ),
    Option(
        "--state-partitions",
        type=int,
        metavar="N",
        help="fixed when the checkpoint is new",
    ),
    Option(
        "--max-restarts",
        type=int,
        metavar="N",
        help="by default a service never gives up",
    ),
)


def read_edits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the typed history from the path given by the `EDITS` option."""
    return read_history(spark, args.edits)


def read_retained_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Batch-read stream records from the path given by the `RETAINED` option."""
    return spark.read.schema(STREAM_RECORD_SCHEMA).parquet(args.stream)


def feed_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read feed lines as a streaming DataFrame using the `FEED` options."""
    return read_feed(spark, args.feed, args.feed_format)


def build_stream_source(spark: SparkSession, args: Namespace) -> StreamSource:
    """Build a stream source from the `STREAM` options."""
    return StreamSource(
        spark, args.stream, args.stream_format, dict(args.stream_option)
    )


def run_streaming_job(args: Namespace, job: Callable[[StreamSettings], object]) -> None:
    """Run a streaming job with the `SERVICE` options, restarting long-running jobs on failure."""
    trigger_interval = None if args.once else args.every
    settings = StreamSettings(args.checkpoint, trigger_interval, args.state_partitions)
    max_restarts = (args.max_restarts or 0) if args.once else args.max_restarts
    run_with_restarts(lambda: job(settings), max_restarts=max_restarts)
