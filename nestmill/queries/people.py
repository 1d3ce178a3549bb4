"""Queries on the flat ``people`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.operators import filter_greater
from nestmill.queries.inputs import load


def over_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people older than 20."""
    return filter_greater(load(spark, data_dir, "people"))
