"""List tracks from two sources: JSON files and a catalog table.

The sources are unioned, not joined. Track ids are strings because the files contain mixed types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.columns import Paths
from nestmill.jobs.arguments import (
    add_catalog_options,
    catalog_database,
    build_job_parser,
)
from nestmill.operators import resolve_choice, stack_tables
from nestmill.session import job_session
from nestmill.sinks import write_files
from nestmill.sources import read_json, read_table, text_schema

CATALOG_TABLE = "reference_data"
LISTED_FIELDS = ["track_id", "track_name", "artist_name"]


def run(
    spark: SparkSession, files: Paths, database: str, table: str = CATALOG_TABLE
) -> DataFrame:
    """Return a row per valid line and per catalog row; ``source`` is ``files`` or ``catalog``."""
    files_df = read_json(
        spark, files, pinned=text_schema(LISTED_FIELDS), one_per_line=True
    )
    catalog_df = resolve_choice(
        read_table(spark, database, table), [("track_id", "cast:string")]
    )
    sources = {"files": files_df, "catalog": catalog_df}
    return stack_tables(
        {name: df.select(LISTED_FIELDS) for name, df in sources.items()}, "source"
    )


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(__doc__, output="a new Parquet folder")
    parser.add_argument(
        "--files", required=True, nargs="+", help="JSON files or folders of them"
    )
    add_catalog_options(parser, [CATALOG_TABLE])
    args = parser.parse_args(argv)
    with job_session("list_tracks") as spark, catalog_database(spark, args) as database:
        write_files(run(spark, args.files, database), args.output)


if __name__ == "__main__":
    main()
