"""Run one corpus operator over a data folder from the command line."""

import argparse
from collections.abc import Sequence

from editpulse.llm.queries import JOBS
from editpulse.session import build_session
from editpulse.storage.workspace import scratch_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="python -m editpulse.llm")
    parser.add_argument("name", choices=JOBS, metavar="NAME", help="one of %(choices)s")
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and pages"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"editpulse {args.name}")
    with scratch_tables(spark):
        JOBS[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
