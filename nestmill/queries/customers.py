"""Queries on the customer directory, including joins with the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.columns import sanitize_column_names
from nestmill.jobs import customer_addresses
from nestmill.operators import join_tables, rename_field
from nestmill.plans import customers, orders
from nestmill.queries.inputs import load, create_table_flow, table_path
from nestmill.sinks import write_files
from nestmill.storage import new_scratch_path
from nestmill.streaming.customers import stream_relationalized_documents
from nestmill.streaming.orders import stream_enriched_orders

FEED = "order_feed"
DIRECTORY = "zip_customers"


def parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the directory's JSON documents into a typed table with a nested array of customers."""
    return customers.parse_documents(load(spark, data_dir, DIRECTORY))


def deduplicated_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per zip code with deduplicated customers, and read the result back."""
    deduplicated_df = customers.deduplicate_directory(parsed_documents(spark, data_dir))
    return write_files(deduplicated_df, new_scratch_path(spark, "directory"), "json")


def documents_of_essential_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join documents to essential orders on zip code, keeping the join key from both sides."""
    essential_df = orders.essential_orders(load(spark, data_dir, FEED))
    joined_df = customers.join_documents_to_orders(
        parsed_documents(spark, data_dir), essential_df
    )
    return rename_field(joined_df, "`.zip`", "right_zip")


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fan-out and unmatched rows per zip code when joining essential orders to the directory."""
    essential_df = orders.essential_orders(load(spark, data_dir, FEED))
    return customers.join_fanout(essential_df, parsed_documents(spark, data_dir))


def addresses_in_essential_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed customer's address once per essential order in the same zip code."""
    paths = table_path(data_dir, FEED), table_path(data_dir, DIRECTORY)
    return customer_addresses.run(spark, *paths)["addresses"]


def delivery_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to all directory addresses that match its customer ID and zip code."""
    orders_df = orders.cast_orders(load(spark, data_dir, FEED))
    return customers.with_listed_addresses(orders_df, parsed_documents(spark, data_dir))


def streamed_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream essential orders, enrich them with customer addresses and return the output."""
    flow = create_table_flow(spark, data_dir, FEED)
    return stream_enriched_orders(flow, load(spark, data_dir, DIRECTORY))


def streamed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents into root and child tables, then join them on the foreign key."""
    tables = stream_relationalized_documents(
        create_table_flow(spark, data_dir, DIRECTORY)
    )
    joined_df = join_tables(tables["root"], tables["root_customers"], "customers", "id")
    return sanitize_column_names(joined_df).select(
        "line_id", "index", "zip", "customers_val_id", "customers_val_address"
    )
