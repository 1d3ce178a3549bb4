"""Command-line argument helpers shared by the jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import SparkSession

from nestmill.sources import temporary_database


def build_job_parser(
    description: str | None, **required_options: str
) -> argparse.ArgumentParser:
    """Build a parser with a required option, such as ``--jdbc-url``, per ``name=help_text`` pair."""
    parser = argparse.ArgumentParser(
        description=description, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    for name, help_text in required_options.items():
        parser.add_argument(
            "--" + name.replace("_", "-"), required=True, help=help_text
        )
    return parser


def add_catalog_options(parser: argparse.ArgumentParser, tables: Sequence[str]) -> None:
    """Add mutually exclusive options for a catalog database or per-table Parquet paths."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--database", help=f"the catalog database that has {', '.join(tables)}"
    )
    group.add_argument(
        "--table",
        action="append",
        type=parse_name_and_path,
        metavar="NAME=PATH",
        help="the Parquet files of one of those tables, where there is no catalog",
    )


def catalog_database(
    spark: SparkSession, args: argparse.Namespace
) -> AbstractContextManager[str]:
    """Return a context manager that yields the database name for ``add_catalog_options`` args."""
    if args.database:
        return nullcontext(args.database)
    return temporary_database(spark, "inputs", dict(args.table))


def parse_name_and_path(text: str) -> tuple[str, str]:
    """Parse a ``NAME=PATH`` argument into a ``(name, path)`` tuple."""
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, got {text!r}")
    return name, path
