"""Streaming queries over the order feed. None uses a watermark, so late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestmill.operators import join_skewed
from nestmill.plans import customers, orders
from nestmill.sinks import KeyedTable
from nestmill.storage import stage
from nestmill.streaming.flow import Flow

ENRICHED_ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, zip bigint, address string"
)
HOURLY_SCHEMA = "hour_start bigint, order_rows bigint, essential_rows bigint, next_day_air_rows bigint"


def essential_orders(flow: Flow) -> DataFrame:
    """Append every essential order, with typed columns and a next-day air flag."""
    essential_df = orders.essential_orders(flow.read(orders.FEED_SCHEMA))
    return flow.append(orders.flag_next_day_air(essential_df))


def stream_deduplicated_orders(flow: Flow) -> DataFrame:
    """Append deduplicated typed orders, dropping resent rows and keeping corrections.

    A duplicate can arrive at any time, so the on-disk state store retains every order seen.
    """
    return flow.append(orders.deduplicate_orders(flow.read(orders.FEED_SCHEMA)))


def stream_enriched_orders(flow: Flow, directory: DataFrame) -> DataFrame:
    """Append every essential order once, with its customer's address (null if unmatched).

    The directory is parsed and reduced to one address per customer at startup, not per micro-batch.
    """
    address_df = stage(
        customers.build_address_lookup(customers.parse_documents(directory))
    )
    essential_df = orders.essential_orders(flow.read(orders.FEED_SCHEMA))
    return flow.append_batches(
        essential_df.select("order_id", "customer_id", "zip"),
        lambda batch: join_skewed(
            batch, address_df, ["zip", "customer_id"], keep_unmatched=True
        ),
        ENRICHED_ORDER_SCHEMA,
    )


def stream_hourly_counts(flow: Flow) -> DataFrame:
    """Upsert hourly order counts into a table, updating them as late rows arrive."""
    # Hourly counts only increase, so the row with the highest count is the latest.
    table = KeyedTable(
        flow.spark, flow.output, HOURLY_SCHEMA, "hour_start", ["order_rows"]
    )
    return flow.merge(orders.count_orders_by_hour(flow.read(orders.FEED_SCHEMA)), table)
