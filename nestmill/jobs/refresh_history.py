"""Rebuild the selected organizations' partitions in the published history.

The history is partitioned by organization name, so a rebuilt partition holds the rows of every
organization with that name, or no rows if they have no history left. Other partitions are not
touched, and the job is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestmill.columns import Paths
from nestmill.jobs.arguments import (
    add_catalog_options,
    catalog_database,
    build_job_parser,
)
from nestmill.plans.legislators import Legislators, history, with_namesakes
from nestmill.session import job_session
from nestmill.sinks import read_back, replace_partitions
from nestmill.sources import read_table


def run(
    inputs: Legislators, predicate: str, history_path: str, columns: Paths = "*"
) -> DataFrame:
    """Refresh the organizations matching the SQL ``predicate`` and return the full history.

    ``columns`` lists the published columns, if only a subset was published.
    """
    organizations_df = with_namesakes(inputs.organizations, predicate)
    refreshed_df = history(inputs._replace(organizations=organizations_df)).select(
        columns
    )
    org_names_df = organizations_df.selectExpr("name AS org_name")
    replace_partitions(refreshed_df, history_path, "org_name", including=org_names_df)
    return read_back(
        refreshed_df.sparkSession, history_path, "parquet", refreshed_df.schema
    )


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__,
        folder="the published history, with one folder per org_name",
        chosen="a SQL condition on the organizations table",
    )
    parser.add_argument(
        "--columns", nargs="+", default="*", help="those published, if not all"
    )
    add_catalog_options(parser, Legislators._fields)
    args = parser.parse_args(argv)
    with job_session("refresh_history") as spark, catalog_database(
        spark, args
    ) as database:
        inputs = Legislators(
            *[read_table(spark, database, name) for name in Legislators._fields]
        )
        run(inputs, args.chosen, args.folder, args.columns)


if __name__ == "__main__":
    main()
