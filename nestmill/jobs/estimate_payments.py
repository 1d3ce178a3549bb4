"""Estimate the total payment for each charge row, to impute amounts set to null during cleaning.

20% of providers are held out from training. The model's holdout error is written alongside the
estimates, together with the error of a baseline that predicts the diagnosis group's median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestmill.jobs.arguments import (
    add_catalog_options,
    catalog_database,
    build_job_parser,
)
from nestmill.jobs.nest_charges import CATALOG_TABLE
from nestmill.operators import Tables
from nestmill.plans import hospitals, payment_model
from nestmill.session import job_session
from nestmill.sinks import write_files
from nestmill.sources import read_table


def run(raw_charges_df: DataFrame, output_dir: str) -> Tables:
    """Write ``estimates`` as Parquet and ``errors`` as JSON under ``output_dir``; return both."""
    amounts_df = hospitals.select_amounts(hospitals.nest_charges(raw_charges_df))
    estimates_df = write_files(
        payment_model.predict_held_out(amounts_df), f"{output_dir}/estimates"
    )
    errors_df = write_files(
        payment_model.compute_held_out_errors(estimates_df),
        f"{output_dir}/errors",
        "json",
    )
    return Tables(estimates=estimates_df, errors=errors_df)


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__, output="a folder that gets the new folders estimates and errors"
    )
    add_catalog_options(parser, [CATALOG_TABLE])
    args = parser.parse_args(argv)
    with job_session("estimate_payments") as spark, catalog_database(
        spark, args
    ) as database:
        run(read_table(spark, database, CATALOG_TABLE), args.output)["errors"].show()


if __name__ == "__main__":
    main()
