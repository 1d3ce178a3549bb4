"""Reshape records using a declared list of field mappings."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import NullType, VariantType

from nestmill.columns import FieldView, Path, split_path
from nestmill.functions import convert, data_type


class FieldMapping(NamedTuple):
    """The source and target path and type of a field. Interchangeable with a plain 4-tuple."""

    source: str
    source_type: str
    target: str
    target_type: str


def apply_mapping(
    df: DataFrame, mappings: Iterable[tuple[str, str, str, str]]
) -> DataFrame:
    """Move, rename and cast fields in a single projection, dropping unmapped fields.

    Dotted target paths create structs, which are never null. Values that cannot be cast become
    null. Type names are case-insensitive. If a source's actual type differs from its declared type,
    it is still cast, with a warning, because catalogs that infer from the first rows are often wrong.
    """
    view = FieldView(df)
    assignments = []
    for source, source_type, target, target_type in mappings:
        field = view.find(source)
        actual = field.type.simpleString()
        declared = data_type(source_type).simpleString()
        if actual != declared and not isinstance(field.type, (VariantType, NullType)):
            warnings.warn(
                f"{source!r} is declared as {declared} but holds {actual}", stacklevel=2
            )
        value = convert(field.value, field.type, data_type(target_type))
        assignments.append((split_path(target), value))
    return view.frame.select(nest_columns(assignments))


def nest_columns(
    assignments: Sequence[tuple[Path, Column]],
    make_struct: Callable[[list[Column]], Column] = struct,
) -> list[Column]:
    """Build named, nested columns from (path, value) pairs, in order of first appearance."""
    groups: dict[str, list[tuple[Path, Column]]] = {}
    for path, value in assignments:
        groups.setdefault(path[0], []).append((path[1:], value))
    columns = []
    for name, group in groups.items():
        if all(subpath for subpath, _ in group):
            columns.append(make_struct(nest_columns(group, make_struct)).alias(name))
        elif len(group) == 1:
            columns.append(group[0][1].alias(name))
        else:
            raise ValueError(f"{name!r} is the target of more than one value")
    return columns
