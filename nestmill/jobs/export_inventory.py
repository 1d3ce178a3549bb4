"""Parse and flatten the JSON stock reports, drop all-null columns and export the result as JSON.

The job also writes a one-record sample, and splits of the table by columns (a, b) and by rows
(pa_200_less, pa_200_more).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.jobs.arguments import build_job_parser
from nestmill.operators import Tables, drop_fields, split_fields, split_rows
from nestmill.plans import inventory
from nestmill.session import job_session
from nestmill.sinks import spigot, write_files, write_tables
from nestmill.sources import read_parquet


def run(
    spark: SparkSession, reports_path: str, output_dir: str
) -> tuple[DataFrame, Tables]:
    """Write ``export`` and ``sample`` under ``output_dir``; return the export and four splits."""
    reports_df = read_parquet(spark, reports_path, inventory.REPORT_SCHEMA)
    flat_df = inventory.flatten_and_drop_null_columns(reports_df)
    export_df = write_files(
        spigot(flat_df, f"{output_dir}/sample"), f"{output_dir}/export", "json"
    )
    return export_df, _split_inventory(export_df)


def _split_inventory(flat_df: DataFrame) -> Tables:
    """Build the standard splits, even if a column they depend on was dropped as all-null."""
    padded_df = inventory.add_missing_stock_columns(flat_df)
    added_columns = padded_df.columns[len(flat_df.columns) :]
    splits = {
        **split_fields(
            padded_df, inventory.SPLIT_COLUMNS, *inventory.COLUMN_SPLIT_FRAME_NAMES
        ),
        **split_rows(
            padded_df, inventory.PINEAPPLE_TEXT_RANGE, *inventory.ROW_SPLIT_FRAME_NAMES
        ),
    }
    return Tables(
        (
            name,
            drop_fields(
                df, [column for column in added_columns if column in df.columns]
            ),
        )
        for name, df in splits.items()
    )


def main(argv: list[str] | None = None) -> None:
    args = build_job_parser(
        __doc__,
        reports="the stock reports (Parquet)",
        output="a folder that gets the new JSON folders export, sample and one per split",
    ).parse_args(argv)
    with job_session("export_inventory") as spark:
        _, splits = run(spark, args.reports, args.output)
        write_tables(splits, args.output, "json")


if __name__ == "__main__":
    main()
