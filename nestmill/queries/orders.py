"""Queries on the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.jobs import next_day_air, validate_orders
from nestmill.operators import (
    frequent_values,
    map_records,
    profile_columns,
    stack_tables,
)
from nestmill.operators.records import Record
from nestmill.plans import orders
from nestmill.plans.orders import ESSENTIAL, NEXT_DAY_AIR_ZIP
from nestmill.queries.inputs import load, create_table_flow, table_path
from nestmill.storage import new_scratch_path
from nestmill.streaming import orders as streams

FEED = "order_feed"
JOIN_KEYS = {
    "zipcode": FEED,
    "person_id": "memberships",
    "organization_id": "memberships",
}


def flagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with typed columns and the next-day air flag."""
    return next_day_air.run(spark, table_path(data_dir, FEED))


def essential_by_python_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to essential orders and flag next-day air using record-level Python functions."""

    def is_essential(order: Record) -> bool:
        return order["essential_item"] == ESSENTIAL

    def flag_order(order: Record) -> Record:
        return (
            {**order, "next_day_air": True}
            if order["zip"] == NEXT_DAY_AIR_ZIP
            else order
        )

    typed_orders = orders.cast_orders(load(spark, data_dir, FEED))
    return map_records(
        typed_orders, flag_order, adds="next_day_air boolean", keep=is_essential
    )


def validated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return clean and quarantined orders with any failed fields."""
    output_path = new_scratch_path(spark, "validated_orders")
    return validate_orders.run(spark, table_path(data_dir, FEED), output_path).drop(
        "raw"
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and approximate distinct counts of the feed's string columns."""
    return profile_columns(load(spark, data_dir, FEED), orders.FEED_TEXT_FIELDS)


def hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values of each join key that account for about 1% or more of the rows."""
    tables = {name: load(spark, data_dir, name) for name in set(JOIN_KEYS.values())}
    hot_values = {
        key: frequent_values(tables[name], key) for key, name in JOIN_KEYS.items()
    }
    return stack_tables(hot_values, "key_name")


def streamed_essential_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream that casts, filters and flags orders and return its output."""
    return streams.essential_orders(create_table_flow(spark, data_dir, FEED))


def streamed_deduplicated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream that deduplicates resent orders and return its output."""
    return streams.stream_deduplicated_orders(create_table_flow(spark, data_dir, FEED))


def streamed_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream that counts orders per hour and return the table it maintains."""
    return streams.stream_hourly_counts(create_table_flow(spark, data_dir, FEED))
