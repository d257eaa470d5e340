"""Run a corpus job on a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spendwatch.llm import queries
from spendwatch.session import build_session
from spendwatch.sources.folders import Folder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m spendwatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds the input tables"
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    Folder(spark, args.output).write_rows(args.job(spark, args.data_dir))


if __name__ == "__main__":
    main()
