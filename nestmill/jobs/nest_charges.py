"""Publish the catalog's hospital charges as nested Parquet records.

Drops rows with a non-integer provider id, strips the currency symbol from the amounts, and
groups the columns into the provider and charges structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.jobs.arguments import (
    add_catalog_options,
    catalog_database,
    build_job_parser,
)
from nestmill.plans import hospitals
from nestmill.session import job_session
from nestmill.sinks import write_files
from nestmill.sources import read_table

CATALOG_TABLE = "hospital_charges"


def run(
    spark: SparkSession, database: str, output_path: str, table: str = CATALOG_TABLE
) -> DataFrame:
    """Write the nested records to ``output_path`` and return them read back from that path."""
    return write_files(
        hospitals.nest_charges(read_table(spark, database, table)), output_path
    )


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(__doc__, output="a new Parquet folder")
    add_catalog_options(parser, [CATALOG_TABLE])
    args = parser.parse_args(argv)
    with job_session("nest_charges") as spark, catalog_database(
        spark, args
    ) as database:
        run(spark, database, args.output)


if __name__ == "__main__":
    main()
