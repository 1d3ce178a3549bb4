"""Streaming pipelines for warehouse stock reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestmill.operators import label_rows
from nestmill.plans import inventory
from nestmill.sinks import KeyedTable
from nestmill.streaming.flow import Flow


def route_reports(flow: Flow) -> DataFrame:
    """Flatten each report and append it as JSON, partitioned by ``frame``.

    A single sink writes both ``frame=pa_200_less`` and ``frame=pa_200_more``, so each report is
    parsed once and each batch is committed to both partitions atomically.
    """
    flattened_df = inventory.flatten_stock(flow.read(inventory.REPORT_SCHEMA))
    routed_df = label_rows(
        flattened_df,
        inventory.PINEAPPLE_TEXT_RANGE,
        *inventory.ROW_SPLIT_FRAME_NAMES,
        into="frame",
    )
    return flow.append(routed_df, "json", partition_by="frame")


def upsert_current_stock(flow: Flow) -> DataFrame:
    """Upsert the latest valid report for each warehouse, regardless of arrival order.

    The stored table is the only state. It keeps the raw report text as a tiebreaker; the returned
    DataFrame has that text parsed and flattened into stock items.
    """
    table = KeyedTable(
        flow.spark,
        flow.output,
        inventory.REPORT_SCHEMA,
        key="warehouse_loc",
        order_by=inventory.RECENCY_COLUMNS,
    )
    valid_reports_df = inventory.filter_valid_reports(
        flow.read(inventory.REPORT_SCHEMA)
    )
    return inventory.flatten_stock(flow.merge(valid_reports_df, table))
