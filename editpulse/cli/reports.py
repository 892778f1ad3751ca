"""Command for running any report against a data directory."""

from argparse import Namespace

from pyspark.sql import SparkSession

from editpulse.cli.options import CommandRegistry, Option, location
from editpulse.reports import REPORTS

commands = CommandRegistry()


@commands.taking(
    Option("name", choices=REPORTS, metavar="NAME", help="one of %(choices)s"),
    location("--data", "folder of the five tables"),
    Option("--output", metavar="PATH", help="new Parquet folder for the whole result"),
    Option(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis, audit or job replay against a data directory."""
    result = REPORTS[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        preview = result.orderBy("rank") if "rank" in result.columns else result
        preview.show(args.rows, truncate=False)
