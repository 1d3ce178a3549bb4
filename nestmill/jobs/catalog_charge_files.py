"""Load a CSV delivery of hospital charges into a typed catalog table.

Column names come from the header. Types are inferred from all records, so a single non-numeric
value anywhere in an otherwise numeric column makes it a string column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.columns import Paths
from nestmill.jobs.arguments import build_job_parser
from nestmill.plans import hospitals
from nestmill.session import job_session
from nestmill.sinks import store_table
from nestmill.sources import ensure_database, read_csv, text_schema


def run(
    spark: SparkSession, files: Paths, database: str, table: str, output_dir: str
) -> DataFrame:
    """Write the table under ``output_dir`` and return it as read back from the catalog.

    With no input files there is no header, so the result is an empty table with the standard
    columns.
    """
    schema = None if files else text_schema(hospitals.CSV_COLUMNS)
    ensure_database(spark, database, f"{output_dir}/database")
    return store_table(
        read_csv(spark, files, schema, infer_types=True), database, table, output_dir
    )


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__,
        database="the catalog database, which is created if need be",
        table="the table's name",
        folder="the folder that gets the table's files",
    )
    parser.add_argument(
        "--files", required=True, nargs="+", help="CSV files or folders of them"
    )
    args = parser.parse_args(argv)
    with job_session("catalog_charge_files") as spark:
        run(spark, args.files, args.database, args.table, args.folder)


if __name__ == "__main__":
    main()
