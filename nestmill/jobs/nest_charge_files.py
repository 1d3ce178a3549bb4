"""Publish a CSV delivery of hospital charges as nested Parquet records.

Each file's header is validated. Rows with the wrong number of fields or a non-integer provider id
are dropped; the rest go through the same transformations as the charges in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.columns import Paths
from nestmill.jobs.arguments import build_job_parser
from nestmill.plans import hospitals
from nestmill.session import job_session
from nestmill.sinks import write_files
from nestmill.sources import read_csv, text_schema


def run(spark: SparkSession, files: Paths, output_dir: str) -> DataFrame:
    """Write the nested records to ``output_dir`` and return them as read back from storage."""
    delivery_df = read_csv(spark, files, text_schema(hospitals.CSV_COLUMNS))
    return write_files(hospitals.nest_charges(delivery_df), output_dir)


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(__doc__, output="a new Parquet folder")
    parser.add_argument(
        "--files", required=True, nargs="+", help="CSV files or folders of them"
    )
    args = parser.parse_args(argv)
    with job_session("nest_charge_files") as spark:
        run(spark, args.files, args.output)


if __name__ == "__main__":
    main()
