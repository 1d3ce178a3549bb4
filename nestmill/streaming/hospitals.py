"""Streaming pipeline for hospital charge files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestmill.plans import hospitals
from nestmill.sources.files import CSV_OPTIONS, text_schema
from nestmill.streaming.flow import Flow


def stream_nested_charges(flow: Flow) -> DataFrame:
    """Transform incoming CSV files into nested charge records and append them to Parquet."""
    charges_df = flow.read(text_schema(hospitals.CSV_COLUMNS), "csv", **CSV_OPTIONS)
    return flow.append(hospitals.nest_charges(charges_df))
