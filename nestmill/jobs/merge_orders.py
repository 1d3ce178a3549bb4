"""Upsert a delivery of orders, including duplicates and corrections, into the current orders table.

The table keeps the latest row per order id by landing time. Merges are idempotent and independent
of delivery order, and an interrupted merge leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.jobs.arguments import build_job_parser
from nestmill.operators import drop_unresolved
from nestmill.plans import orders
from nestmill.session import job_session
from nestmill.sinks import KeyedTable
from nestmill.sources import read_parquet


def get_current_orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the current orders table stored at ``path``."""
    order_by = ["landed_at", "timestamp", "zip", "customer_id", "essential_item"]
    return KeyedTable(spark, path, orders.LANDED_ORDER_SCHEMA, "order_id", order_by)


def run(delivery_df: DataFrame, target: str) -> DataFrame:
    """Upsert raw feed rows into the table at ``target`` and return the updated table."""
    table = get_current_orders_table(delivery_df.sparkSession, target)
    table.merge(
        drop_unresolved(orders.cast_orders(delivery_df, "landed_at"), "order_id")
    )
    return table.read()


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__, delivery="feed rows (Parquet)", target="the table's folder"
    )
    args = parser.parse_args(argv)
    with job_session("merge_orders") as spark:
        run(read_parquet(spark, args.delivery, orders.FEED_SCHEMA), args.target)


if __name__ == "__main__":
    main()
