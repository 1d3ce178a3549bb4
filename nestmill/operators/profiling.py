"""Approximate, single-pass profiling of large tables using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from nestmill.columns import FieldView, Paths, as_list, top_level_column

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# Pre-merge sketches into this many buckets so that no task receives one from every partition.
_MERGE_BUCKETS = 256


def profile_columns(df: DataFrame, paths: Paths) -> DataFrame:
    """Return exact ``row_count``, ``null_count``, ``max_length``, plus ``approx_distinct``, per field."""
    view = FieldView(df)
    fields = [view.find(path) for path in as_list(paths)]
    partial_aggs = [count("*").alias("rows")]
    profiles = []
    row_count = coalesce(F.sum("rows"), lit(0))
    for i, field in enumerate(fields):
        # The HLL sketch ignores empty strings, so hash the values first to count them too.
        hashed = when(field.value.isNotNull(), xxhash64(field.value))
        partial_aggs += [
            count(field.value).alias(f"values{i}"),
            F.max(length(field.value.cast("string"))).alias(f"length{i}"),
            hll_sketch_agg(hashed, _HLL_LOG_REGISTERS).alias(f"sketch{i}"),
        ]
        profiles.append(
            struct(
                lit(field.dotted).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - coalesce(F.sum(f"values{i}"), lit(0))).alias("null_count"),
                F.max(f"length{i}").cast("bigint").alias("max_length"),
                hll_sketch_estimate(hll_union_agg(f"sketch{i}")).alias(
                    "approx_distinct"
                ),
            )
        )
    partial_df = _group_by_merge_bucket(view.frame).agg(*partial_aggs)
    return partial_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def frequent_values(df: DataFrame, path: str, min_share: float = 0.01) -> DataFrame:
    """Return a field's most frequent non-null values as ``key_value`` and ``estimated_rows``.

    Includes every value in at least ``min_share`` of the non-null rows, and none below half that
    share. The sketch is sized so that the error in any count is at most a fifth of that share.
    """
    view = FieldView(df)
    values_df = view.frame.select(
        view.find(path).value.cast("string").alias("value")
    ).dropna()
    max_tracked = lit(math.ceil(15 / min_share))
    k = lit(math.ceil(2 / min_share))
    partial_df = _group_by_merge_bucket(values_df).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
            "sketch"
        ),
    )
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        merged_df.select("rows", inline(top_k))
        .where(col("count") >= 0.75 * min_share * col("rows"))
        .select(col("item").alias("key_value"), col("count").alias("estimated_rows"))
    )


def group_quantiles(
    df: DataFrame,
    keys: Paths,
    column: str,
    quantiles: Mapping[str, float],
    relative_error: float = 0.001,
) -> DataFrame:
    """Return the exact ``value_count`` and a column per named quantile for each key, ignoring nulls.

    Each quantile is a value from the group, with a rank error of at most ``relative_error`` times
    the count. Keys with only null values are omitted.
    """
    value = top_level_column(column)
    estimates = percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / relative_error)
    )
    return (
        df.where(value.isNotNull())
        .groupBy(*map(top_level_column, as_list(keys)))
        .agg(
            count("*").alias("value_count"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    return df.groupBy((spark_partition_id() % _MERGE_BUCKETS).alias("lane"))
