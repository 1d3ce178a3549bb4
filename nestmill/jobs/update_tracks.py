"""Upsert new and revised tracks from JSON lines into the catalog table.

Records are conformed to the table's existing schema. The updated table replaces the old one
atomically, and the job is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestmill.jobs.arguments import (
    add_catalog_options,
    catalog_database,
    build_job_parser,
)
from nestmill.jobs.list_tracks import CATALOG_TABLE
from nestmill.plans import tracks
from nestmill.session import job_session
from nestmill.sinks import store_table
from nestmill.sources import read_parquet, read_table
from nestmill.sources.line_tables import LINE_TABLE_SCHEMA


def run(
    lines_df: DataFrame, database: str, base_path: str, table: str = CATALOG_TABLE
) -> DataFrame:
    """Write the new table version under ``base_path`` and return it read from the catalog."""
    existing_df = read_table(lines_df.sparkSession, database, table)
    return store_table(
        tracks.upsert_tracks(existing_df, lines_df), database, table, base_path
    )


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__,
        lines="the JSON lines with their line_id (Parquet)",
        folder="the folder that gets each version of the table's files",
    )
    add_catalog_options(parser, [CATALOG_TABLE])
    args = parser.parse_args(argv)
    with job_session("update_tracks") as spark, catalog_database(
        spark, args
    ) as database:
        run(read_parquet(spark, args.lines, LINE_TABLE_SCHEMA), database, args.folder)


if __name__ == "__main__":
    main()
