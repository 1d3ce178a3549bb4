"""Detect and drop fields that are null in every row."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, from_json, isnotnull, lit
from pyspark.sql.types import NullType, StringType

from nestmill.columns import Field, FieldView, Paths, as_list, with_positional_names
from nestmill.functions.casts import convert_field

# Rows sampled before the full scan, to rule out fields that are clearly populated.
_SAMPLE_ROWS = 200


def drop_null_fields(df: DataFrame, *, scan: bool | Paths = True) -> DataFrame:
    """Drop fields that are null in every row, including nested struct fields. Rows are preserved.

    A field with any non-null value is kept; empty strings and empty arrays are non-null. A small
    sample rules out most fields, so the full scan reads only the remaining candidates.
    An empty DataFrame gives no evidence either way, so its typed fields are kept.

    ``void`` fields are dropped without reading the data. Set ``scan`` to a list of paths to limit
    which other fields are checked, or to false to check none, which runs no job and supports streaming.
    """
    view = FieldView(df)
    if isinstance(scan, bool):
        fields_to_scan = view.leaves() if scan else []
    else:
        fields_to_scan = [
            leaf for path in as_list(scan) for leaf in view.find(path).leaves()
        ]
    null_fields = [leaf for leaf in view.leaves() if isinstance(leaf.type, NullType)]
    if typed_fields := [
        leaf for leaf in fields_to_scan if not isinstance(leaf.type, NullType)
    ]:
        null_fields += _find_all_null_fields(view.frame, typed_fields)
    return view.rebuild({leaf.path: None for leaf in null_fields})


def cast_void_to_string(df: DataFrame) -> DataFrame:
    """Cast top-level ``void`` columns to string, for sinks that do not support ``void``."""
    view = FieldView(df)
    void_fields = [field for field in view.top if isinstance(field.type, NullType)]
    return view.rebuild(
        {field.path: convert_field(field, StringType()) for field in void_fields}
    )


def count_values(df: DataFrame) -> DataFrame:
    """Return each field's dotted ``path``, ``row_count`` and ``non_null_count``; empty if no rows."""
    view = FieldView(df)
    leaves = view.leaves()
    # Build the expressions as SQL strings so a very wide table needs one JVM call, not thousands.
    flat_df = with_positional_names(view.frame.select([leaf.source for leaf in leaves]))
    not_null_sql = ", ".join(f"{name} IS NOT NULL" for name in flat_df.columns)
    paths = from_json(
        lit(json.dumps([leaf.dotted for leaf in leaves])), "array<string>"
    )
    # Per-field aggregates, or a filter on top of them, make planning time quadratic in field count.
    return (
        flat_df.selectExpr(
            f"posexplode(array({not_null_sql})::array<boolean>) AS (position, is_filled)"
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("row_count"),
            count_if("is_filled").alias("non_null_count"),
        )
        .orderBy("position")
        .select(paths[col("position")].alias("path"), "row_count", "non_null_count")
    )


def _find_all_null_fields(df: DataFrame, fields: Sequence[Field]) -> list[Field]:
    sample_rows = df.select([isnotnull(field.source) for field in fields]).take(
        _SAMPLE_ROWS
    )
    candidates = [
        field for field, not_null in zip(fields, zip(*sample_rows)) if not any(not_null)
    ]
    if not candidates:
        return []
    counts = df.agg(*[F.count(field.source) for field in candidates]).first()
    return [field for field, count in zip(candidates, counts) if count == 0]
