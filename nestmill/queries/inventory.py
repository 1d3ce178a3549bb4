"""Queries on warehouse stock reports. Dots in output column names are replaced with underscores."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from nestmill.columns import FieldView, top_level_column, sanitize_column_names
from nestmill.jobs import export_inventory
from nestmill.operators import (
    count_values,
    filter_records,
    infer_added_fields,
    join_tables,
    label_rows,
    map_records,
    relationalize,
    select_fields,
    split_fields,
    unbox,
)
from nestmill.operators.records import Record
from nestmill.operators.rows import Comparisons
from nestmill.plans import inventory
from nestmill.queries.inputs import load, create_table_flow, table_path
from nestmill.sinks import write_files
from nestmill.sources import read_csv
from nestmill.storage import new_scratch_path
from nestmill.streaming import inventory as streams

REPORTS = "warehouse_inventory"
STOCK_COLUMNS = [
    "warehouse_loc",
    "counted_at",
    "data.strawberry",
    "data.pineapple",
    "data.mango",
]

LOW_STOCK_THRESHOLD = 100

_INTEGER = re.compile(r"\s*([+-]?)0*(\d{1,19})\s*", re.ASCII)


def parsed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's JSON into a struct and flag malformed records."""
    reports_df = load(spark, data_dir, REPORTS)
    return inventory.parse_reports(
        reports_df, inventory.REPORT_ITEMS_SCHEMA, malformed="malformed"
    )


def populated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per flattened report column, excluding all-null columns."""
    populated_df = inventory.flatten_and_drop_null_columns(
        load(spark, data_dir, REPORTS)
    )
    return count_values(populated_df).select(
        col("path").alias("column_name"), "non_null_count"
    )


def column_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flattened reports by column into frames ``a`` and ``b`` and return their union."""
    flat_df = inventory.flatten_stock(load(spark, data_dir, REPORTS))
    splits = split_fields(
        flat_df, inventory.SPLIT_COLUMNS, *inventory.COLUMN_SPLIT_FRAME_NAMES
    )
    # Explode into both frames so that each report is parsed once; a union would parse it twice.
    exploded_df = flat_df.withColumn("frame", explode(lit(list(splits))))
    frame_by_column = {
        column: name for name, split_df in splits.items() for column in split_df.columns
    }
    masked_columns = {
        c: when(col("frame") == name, top_level_column(c))
        for c, name in frame_by_column.items()
    }
    return _select_stock_columns(exploded_df.withColumns(masked_columns), "frame")


def text_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flattened reports by a string comparison on pineapple count and return the union."""
    return _split_and_union_rows(
        load(spark, data_dir, REPORTS), inventory.PINEAPPLE_TEXT_RANGE
    )


def numeric_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flattened reports by a numeric comparison on pineapple count and return the union."""
    return _split_and_union_rows(
        load(spark, data_dir, REPORTS), inventory.PINEAPPLE_NUMBER_RANGE
    )


def exported_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job and return each report's stocked items from the JSON output."""
    output_path = new_scratch_path(spark, "inventory")
    exported_df, _ = export_inventory.run(
        spark, table_path(data_dir, REPORTS), output_path
    )
    return _select_stock_columns(inventory.add_missing_stock_columns(exported_df))


def report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per report item, using a key-value child table instead of a column per item."""
    reports_df = inventory.parse_reports(
        load(spark, data_dir, REPORTS), "map<string,string>"
    )
    tables = relationalize(reports_df)
    return join_tables(tables["root"], tables["root_data"], "data", "id").select(
        "id",
        "warehouse_loc",
        "counted_at",
        top_level_column("data.key").alias("key"),
        top_level_column("data.val").alias("value"),
    )


def csv_round_trip_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw reports to CSV and read them back, preserving embedded newlines."""
    output_path = new_scratch_path(spark, "reports")
    write_files(load(spark, data_dir, REPORTS), output_path, "csv")
    return read_csv(spark, output_path, inventory.REPORT_SCHEMA, multi_line=True)


def low_stock_by_python_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-stock fields that a Python function adds to each parseable report.

    The schemas of both the report data and the added fields are inferred.
    """

    def has_parsed_data(report: Record) -> bool:
        return report["data"] is not None

    def add_low_stock_fields(report: Record) -> Record:
        for item, value in report["data"].items():
            match = type(value) in (int, str) and _INTEGER.fullmatch(str(value))
            if (
                match
                and -(2**63)
                <= (count := int(match[1] + match[2]))
                < LOW_STOCK_THRESHOLD
            ):
                report[f"low_{item}"] = count
        return report

    reports_df = unbox(load(spark, data_dir, REPORTS), "data")
    valid_df = filter_records(reports_df, has_parsed_data)
    flagged_df = map_records(
        valid_df,
        add_low_stock_fields,
        infer_added_fields(valid_df, add_low_stock_fields),
    )
    view = FieldView(flagged_df)
    added_fields = view.top[len(reports_df.columns) :]
    entries = [
        struct(lit(f.name).alias("field"), f.value.alias("value")) for f in added_fields
    ]
    entries_array = array(*entries).cast("array<struct<field: string, value: bigint>>")
    return view.frame.select(
        *[view.find(name).unchanged for name in ("warehouse_loc", "counted_at")],
        F.filter(entries_array, lambda entry: entry["value"].isNotNull()).alias(
            "added"
        ),
        lit(len(added_fields)).cast("bigint").alias("added_columns"),
    )


def stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the current stock of each item across all warehouses."""
    return inventory.compute_stock_totals(load(spark, data_dir, REPORTS))


def streamed_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed reports to two JSON directories and return their combined contents."""
    routed_df = streams.route_reports(create_table_flow(spark, data_dir, REPORTS))
    return _select_stock_columns(routed_df, "frame")


def streamed_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed reports into the current stock table and return each warehouse's latest counts."""
    return _select_stock_columns(
        streams.upsert_current_stock(create_table_flow(spark, data_dir, REPORTS))
    )


def _split_and_union_rows(reports_df: DataFrame, comparisons: Comparisons) -> DataFrame:
    """Compute the union of the two ``split_rows`` outputs in a single pass over the reports."""
    flat_df = inventory.flatten_stock(reports_df)
    frame_names = inventory.ROW_SPLIT_FRAME_NAMES
    return _select_stock_columns(
        label_rows(flat_df, comparisons, *frame_names, into="frame"), "frame"
    )


def _select_stock_columns(df: DataFrame, *leading_cols: str) -> DataFrame:
    names = [*leading_cols, *STOCK_COLUMNS]
    return sanitize_column_names(
        select_fields(df, names).select(*map(top_level_column, names))
    )
