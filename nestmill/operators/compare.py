"""Compare DataFrames and deduplicate rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct

from nestmill.columns import (
    Paths,
    as_list,
    top_level_column,
    unique_column_name,
    with_positional_names,
)
from nestmill.session import register_pickle_by_value


def count_differences(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames, with both counts.

    The comparison is null-safe and ignores row order. It uses a single aggregation over both
    inputs, so duplicate rows are combined before the shuffle.
    """
    is_left_col = unique_column_name(left, "on_left")
    combined_df = left.withColumn(is_left_col, lit(True)).unionByName(
        right.withColumn(is_left_col, lit(False))
    )
    return (
        combined_df.groupBy(*map(top_level_column, left.columns))
        .agg(
            count_if(top_level_column(is_left_col)).alias(left_count_col),
            count_if(~top_level_column(is_left_col)).alias(right_count_col),
        )
        .where(top_level_column(left_count_col) != top_level_column(right_count_col))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a batch DataFrame, or a stream with flat columns, treating nulls as equal.

    For streams, Spark shuffles every duplicate to the task that holds the row's state. Each Arrow
    batch is therefore deduplicated first, to limit skew from heavily repeated rows.
    """
    if df.isStreaming:
        register_pickle_by_value()
        df = with_positional_names(df).mapInArrow(_distinct_in_batch, df.schema)
    return df.dropDuplicates()


def latest_rows(df: DataFrame, keys: Paths, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, with nulls lowest.

    The remaining columns break ties, so the result does not depend on row order. Each task
    shuffles only one candidate per key, even for hot keys.
    """
    keys = as_list(keys)
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by}),
    ]
    latest_col = unique_column_name(df, "latest")
    latest_df = df.groupBy(*map(top_level_column, keys)).agg(
        F.max(struct(*map(top_level_column, sort_cols))).alias(latest_col)
    )
    return latest_df.select(
        [
            (
                top_level_column(name)
                if name in keys
                else top_level_column(latest_col)[name].alias(name)
            )
            for name in df.columns
        ]
    )


def most_frequent_rows(df: DataFrame, keys: Paths) -> DataFrame:
    """Return each key's most frequent row, distinct row count (``variants``) and ``row_count``.

    Ties are broken by comparing the columns from left to right, ascending with nulls last.
    """
    keys = as_list(keys)
    value_cols = [name for name in df.columns if name not in keys]
    count_col = unique_column_name(df, "copies")
    mode_col = unique_column_name(df, "best")
    tie_breakers = [
        expr
        for name in value_cols
        for expr in (top_level_column(name).isNull(), top_level_column(name))
    ]
    sort_key = struct(
        *[
            expr.alias(f"_{i}")
            for i, expr in enumerate([-top_level_column(count_col), *tie_breakers])
        ]
    )
    mode_df = (
        df.groupBy(*map(top_level_column, df.columns))
        .agg(count("*").alias(count_col))
        .groupBy(*map(top_level_column, keys))
        .agg(
            F.min(sort_key).alias(mode_col),
            count("*").alias("variants"),
            F.sum(top_level_column(count_col)).alias("row_count"),
        )
    )
    values = [
        top_level_column(mode_col)[f"_{2 * i}"].alias(name)
        for i, name in enumerate(value_cols, 1)
    ]
    return mode_df.select(
        *map(top_level_column, keys), *values, "variants", "row_count"
    )


def _distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
