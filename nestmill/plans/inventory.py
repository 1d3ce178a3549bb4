"""Transforms for warehouse stock reports, which store item counts as a JSON object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from nestmill.functions import data_type, read_bigint
from nestmill.operators import (
    drop_null_fields,
    infer_text_schema,
    keep_json_objects,
    latest_rows,
    unbox,
    unnest,
)

REPORT_SCHEMA = "warehouse_loc string, data string, counted_at timestamp_ntz"

# Schemas for the standard report items and for the stocked subset.
REPORT_ITEMS_SCHEMA = "mango string, pears string, pineapple string, strawberry string"
STOCKED_ITEMS_SCHEMA = "strawberry string, pineapple string, mango string"
FLAT_STOCK_SCHEMA = (
    "warehouse_loc string, counted_at timestamp_ntz, "
    "`data.strawberry` string, `data.pineapple` string, `data.mango` string"
)

# Standard column and row splits of the flattened table, and their output frame names.
SPLIT_COLUMNS = ["`data.strawberry`", "`data.pineapple`"]
COLUMN_SPLIT_FRAME_NAMES = ("a", "b")
PINEAPPLE_TEXT_RANGE = {"`data.pineapple`": {">": "100", "<": "200"}}
PINEAPPLE_NUMBER_RANGE = {"`data.pineapple`": {">": 100, "<": 200}}
ROW_SPLIT_FRAME_NAMES = ("pa_200_less", "pa_200_more")

# Sort keys for selecting a warehouse's latest report. The greatest ``data`` string breaks ties.
RECENCY_COLUMNS = ("counted_at", "data")


def parse_reports(
    reports_df: DataFrame, items_schema: str, **options: str
) -> DataFrame:
    """Parse ``data`` into the given struct or map type and make it the last column."""
    return unbox(
        reports_df.select("warehouse_loc", "counted_at", "data"),
        "data",
        items_schema,
        **options,
    )


def flatten_stock(reports_df: DataFrame) -> DataFrame:
    """Flatten reports into one ``data.ITEM`` string column per stocked item."""
    return unnest(parse_reports(reports_df, STOCKED_ITEMS_SCHEMA))


def flatten_and_drop_null_columns(reports_df: DataFrame) -> DataFrame:
    """Flatten reports into one ``data.KEY`` string column per key and drop all-null columns.

    Schema inference already identifies the all-null keys, so they are not scanned again.
    """
    flat_df = unnest(unbox(reports_df, "data", infer_text_schema(reports_df, "data")))
    return drop_null_fields(
        flat_df, scan=[name for name in reports_df.columns if name != "data"]
    )


def add_missing_stock_columns(flat_df: DataFrame) -> DataFrame:
    """Add any missing ``flatten_stock`` output columns as typed nulls."""
    missing_fields = [
        field
        for field in data_type(FLAT_STOCK_SCHEMA)
        if field.name not in flat_df.columns
    ]
    return flat_df.select(
        "*", *[lit(None).cast(f.dataType).alias(f.name) for f in missing_fields]
    )


def filter_valid_reports(reports_df: DataFrame) -> DataFrame:
    """Keep reports with a non-null location and timestamp and a valid JSON object in ``data``."""
    return keep_json_objects(
        reports_df.dropna(subset=["warehouse_loc", "counted_at"]), "data"
    )


def compute_stock_totals(reports_df: DataFrame) -> DataFrame:
    """Sum stock per item over each warehouse's latest valid report, with no fallback to older ones.

    ``warehouses`` counts the reports with an integer value for the item, and ``unreadable`` counts
    those with any other non-null value.
    """
    latest_df = latest_rows(
        filter_valid_reports(reports_df), "warehouse_loc", RECENCY_COLUMNS
    )
    entries_df = parse_reports(latest_df, "map<string,string>").select(explode("data"))
    quantity = read_bigint(col("value"))
    return entries_df.groupBy(col("key").alias("item")).agg(
        count(quantity).alias("warehouses"),
        F.sum(quantity.cast("decimal(28,0)")).try_cast("bigint").alias("total_stock"),
        (count("value") - count(quantity)).alias("unreadable"),
    )
