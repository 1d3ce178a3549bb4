"""Resolve fields whose type varies between records.

These fields are read as ``variant`` from JSON and as strings from CSV.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from nestmill.columns import FieldView, Paths, as_list
from nestmill.functions import convert, data_type
from nestmill.functions.casts import convert_field


def resolve_choice(df: DataFrame, specs: Iterable[tuple[str, str]]) -> DataFrame:
    """Cast each listed field to a single type, e.g. ``[("provider id", "cast:long")]``.

    Values that cannot be cast become null; no rows are dropped.
    """
    view = FieldView(df)
    replacements = {}
    for path, action in specs:
        operation, _, type_name = action.partition(":")
        if operation.lower() != "cast" or not type_name:
            raise ValueError(
                f"unknown action {action!r} for {path!r}; write 'cast:<type>'"
            )
        field = view.find(path)
        replacements[field.path] = convert_field(field, data_type(type_name))
    return view.rebuild(replacements)


def drop_unresolved(df: DataFrame, paths: Paths) -> DataFrame:
    """Drop rows where any of the listed fields is null."""
    view = FieldView(df)
    not_null_checks = [view.find(path).value.isNotNull() for path in as_list(paths)]
    return view.where(reduce(and_, not_null_checks, lit(True)))


def count_unresolved(df: DataFrame, path: str, type_name: str) -> DataFrame:
    """Return a one-row summary of the effect of casting a field to the given type.

    ``total_rows`` is the sum of ``resolved``, ``missing`` (already null) and ``uncastable``.
    """
    view = FieldView(df)
    field = view.find(path)
    total = count("*")
    non_null = count(field.value)
    resolved = count(convert(field.value, field.type, data_type(type_name)))
    return view.frame.agg(
        total.alias("total_rows"),
        resolved.alias("resolved"),
        (total - non_null).alias("missing"),
        (non_null - resolved).alias("uncastable"),
    )
