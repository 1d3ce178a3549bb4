"""Helpers for locating and loading the raw tables in a data directory."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from nestmill.plans import customers, inventory, orders
from nestmill.sources import read_parquet, temporary_database
from nestmill.sources.line_tables import LINE_TABLE_SCHEMA
from nestmill.storage import exists, new_scratch_path
from nestmill.streaming import Flow

# Raw feeds use explicit schemas; other tables use the schema stored in their Parquet files.
DECLARED_SCHEMAS = {
    "order_feed": orders.FEED_SCHEMA,
    "zip_customers": customers.LINES_SCHEMA,
    "warehouse_inventory": inventory.REPORT_SCHEMA,
    "charge_csv_lines": LINE_TABLE_SCHEMA,
    "track_json_lines": LINE_TABLE_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a raw table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table, using its declared schema if it has one."""
    return read_parquet(
        spark, table_path(data_dir, table_name), DECLARED_SCHEMAS.get(table_name)
    )


def register_temp_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> AbstractContextManager[str]:
    """Return a context manager that registers raw tables in a temporary database and yields its name."""
    return temporary_database(
        spark, "raw", {name: table_path(data_dir, name) for name in table_names}
    )


def create_flow(spark: SparkSession, source_path: str) -> Flow:
    """Create a flow over all files in ``source_path``, with new output and checkpoint directories."""
    scratch_dir = new_scratch_path(spark, "stream")
    return Flow(
        spark, source_path, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
    )


def create_table_flow(spark: SparkSession, data_dir: str, table_name: str) -> Flow:
    """Create a flow over a raw table, using a glob pattern so that the source can be a single file."""
    if not exists(spark, table_path(data_dir, table_name)):
        raise FileNotFoundError(table_path(data_dir, table_name))
    return create_flow(spark, table_path(data_dir, "{" + table_name + "}"))
