"""Spark steps shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from nestmill.session import apply_default_settings
from nestmill.storage import stage

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write a step's result to shared storage so Spark can clean up the step's shuffle files.

    This bounds a multi-step job's scratch disk usage by its largest step rather than the sum of
    all steps. Losing an executor requires recomputing at most the current step.
    """
    with apply_default_settings(df.sparkSession, _STEP_SETTINGS):
        return stage(df)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``; ties are kept or dropped together.

    The threshold comes from a histogram, which avoids a global sort. The histogram is small enough
    to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    histogram = counts.groupBy(col("count").alias("value")).count().collect()
    cumulative_rows = 0
    for value, n_rows in sorted(histogram, reverse=True):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.where(col("count") > value)
    return counts
