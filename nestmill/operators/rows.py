"""Filter and split rows with predicates that Spark can push down to the scan."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from numbers import Number
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DoubleType, StringType, VariantType

from nestmill.columns import Field, FieldView
from nestmill.functions import convert
from nestmill.operators.collection import Tables, table_pair

Comparisons = Mapping[str, Mapping[str, Any]]

_COMPARATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}


def filter_greater(
    df: DataFrame, column: str = "age", threshold: Any = 20
) -> DataFrame:
    """Keep rows whose value is strictly greater than the threshold, excluding nulls."""
    view = FieldView(df)
    return view.where(_compare(view.find(column), ">", threshold))


def split_rows(
    df: DataFrame, comparisons: Comparisons, matching_name: str, non_matching_name: str
) -> Tables:
    """Split rows into two tables: those matching all comparisons, and the rest, including nulls.

    ``comparisons`` maps a path to its bounds, e.g. ``{"count": {">": 100, "<": 200}}``. For a
    string field, the bound's type determines the comparison: string bounds compare in code point
    order, while numeric bounds compare against the field cast to a double.

    Each table scans the input separately. To write both in one pass, use ``label_rows``.
    """
    view = FieldView(df)
    predicate = _build_predicate(view, comparisons)
    non_matching_df = view.where(~predicate.eqNullSafe(True))
    return table_pair(
        matching_name, view.where(predicate), non_matching_name, non_matching_df
    )


def label_rows(
    df: DataFrame,
    comparisons: Comparisons,
    matching_name: str,
    non_matching_name: str,
    *,
    into: str,
) -> DataFrame:
    """Add a column with the name of the table that ``split_rows`` would assign each row to."""
    view = FieldView(df)
    label = when(_build_predicate(view, comparisons), matching_name).otherwise(
        non_matching_name
    )
    return view.adding([label.alias(into)])


def _build_predicate(view: FieldView, comparisons: Comparisons) -> Column:
    conditions = [
        _compare(view.find(path), op, bound)
        for path, bounds in comparisons.items()
        for op, bound in bounds.items()
    ]
    return reduce(operator.and_, conditions, lit(True))


def _compare(field: Field, op: str, bound: Any) -> Column:
    if op not in _COMPARATORS:
        raise ValueError(f"unknown comparison {op!r}; use one of {list(_COMPARATORS)}")
    value = field.value
    if isinstance(field.type, (StringType, VariantType)):
        comparison_type = DoubleType() if isinstance(bound, Number) else StringType()
        value = convert(value, field.type, comparison_type)
    return _COMPARATORS[op](value, lit(bound))
