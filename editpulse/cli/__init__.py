"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
from collections.abc import Sequence

import editpulse
from editpulse.cli import layers, maintenance, monitors, reports
from editpulse.cli.options import key_value
from editpulse.session import build_session
from editpulse.storage.workspace import scratch_tables

COMMANDS = (
    *layers.commands,
    *maintenance.commands,
    *monitors.commands,
    *reports.commands,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, which stores the selected subcommand's handler in `run`."""
    parser = argparse.ArgumentParser(prog="editpulse", description=editpulse.__doc__)
    parser.add_argument(
        "--conf",
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log warnings only, and no previews"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.help, description=command.help
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.flag, **option.details)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("editpulse").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    spark = build_session(f"editpulse {args.command}", dict(args.conf))
    with scratch_tables(spark):
        args.run(spark, args)
