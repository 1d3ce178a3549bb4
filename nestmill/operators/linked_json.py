"""Relationalize JSON records with unknown, inconsistent schemas into flat linked tables.

A single pass over Arrow batches traverses the records to any depth and stages each table's rows as
maps from column name to *cell*: a one-letter type tag followed by the value as a string. An
aggregation over the staged rows infers the schemas, and each table is a projection of those rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    left,
    lit,
    shiftright,
    substr,
    try_element_at,
    when,
)

from nestmill.columns import top_level_column
from nestmill.json_reading import Double, Long, read_objects, to_string_array
from nestmill.operators.collection import Tables
from nestmill.operators.linked_tables import child_name
from nestmill.session import register_pickle_by_value
from nestmill.storage import stage

# Cell type tags. Only short integers and fractions can be cast to double without losing precision.
_LINK, _BOOLEAN, _SHORT_INTEGER, _LONG_INTEGER, _FRACTION, _TEXT = "abilft"

# A column gets the first type that covers all its tags, falling back to string.
_CELL_TAGS_BY_TYPE = {
    "void": set(),
    "boolean": {_BOOLEAN},
    "bigint": {_LINK, _SHORT_INTEGER, _LONG_INTEGER},
    "double": {_SHORT_INTEGER, _FRACTION},
}

# Join key layout, from high to low bits: band (key range), partition id, per-partition counter.
_BAND_SHIFT, _PARTITION_SHIFT = 56, 33

_ROWS_SCHEMA = "table string, id bigint, index bigint, cells map<string, string>"

# Child tables are keyed by their element name, which always ends in ".val", so this cannot collide.
_ROOT_TABLE = ""


def relationalize_json(
    df: DataFrame,
    column: str,
    root_name: str = "root",
    staging_folder: str | None = None,
) -> Tables:
    """Convert the valid JSON objects in a string column to linked tables, like ``relationalize``.

    The type of a field ``P`` may vary between records: scalars go to column ``P``, objects go to
    ``P.KEY``, and arrays store a numeric join key in ``P`` that never collides with its scalars.
    Names are case-sensitive, and paths with the same dotted name share a column. A numeric column
    is bigint or double if that is lossless, and string otherwise. A child table's ``id`` is a
    string if the parent's join key is.
    """
    register_pickle_by_value()
    texts = df.select(top_level_column(column).alias("text"))
    staged_df = stage(texts.mapInArrow(_table_rows, _ROWS_SCHEMA), staging_folder)

    tag = left("value", lit(1))
    text = substr("value", lit(2))
    band = when(tag != _LINK, shiftright(text.try_cast("bigint"), _BAND_SHIFT))
    profile_df = (
        staged_df.select("table", explode("cells"))
        .select("table", "key", tag, band)
        .distinct()
    )
    tags_by_column = defaultdict(set)
    used_bands = defaultdict(set)
    for table, name, cell_tag, scalar_band in profile_df.collect():
        tags_by_column[table, name].update(cell_tag or "")
        used_bands[name].add(scalar_band)

    columns: dict[str, list[Column]] = defaultdict(list)
    join_key_specs: dict[str, tuple[int, str]] = {}
    for (table, name), tags in sorted(tags_by_column.items()):
        type_name = next(
            (
                dtype
                for dtype, allowed_tags in _CELL_TAGS_BY_TYPE.items()
                if tags <= allowed_tags
            ),
            "string",
        )
        cell = try_element_at("cells", lit(name))
        value = substr(cell, lit(2))
        if _LINK in tags:
            key_offset = (
                min(set(range(-128, 128)) - used_bands[name], key=abs) << _BAND_SHIFT
            )
            join_key = (value.cast("bigint") + key_offset).cast("string")
            value = when(cell.startswith(_LINK), join_key).otherwise(value)
            join_key_specs[name] = max(
                join_key_specs.get(name, ()), (key_offset, type_name)
            )
        columns[table].append(
            (value.cast(type_name) if tags else lit(None)).alias(name)
        )

    tables = Tables(
        {
            root_name: staged_df.where(col("table") == _ROOT_TABLE).select(
                columns[_ROOT_TABLE]
            )
        }
    )
    for name, (key_offset, type_name) in join_key_specs.items():
        join_key = (col("id") + key_offset).cast(type_name).alias("id")
        table = f"{name}.val"
        child_df = staged_df.where(col("table") == table).select(
            join_key, "index", *columns[table]
        )
        tables[child_name(root_name, name)] = child_df
    return tables


def _table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    join_keys = count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
    for batch in batches:
        rows = [
            (_ROOT_TABLE, None, None, record)
            for _, record in read_objects(batch.column(0))
        ]
        names, cells, offsets = [], [], [0]
        # Array elements are appended to the list during iteration and processed by this same loop.
        for *_, members in rows:
            row_cells, arrays = _flatten(members)
            join_key = next(join_keys) if arrays else None
            for name, items in arrays.items():
                row_cells[name], table = f"{_LINK}{join_key}", f"{name}.val"
                rows.extend(
                    (table, join_key, index, {table: item})
                    for index, item in enumerate(items)
                )
            names.extend(row_cells)
            cells.extend(row_cells.values())
            offsets.append(len(names))
        if rows:
            tables, ids, indexes, _ = zip(*rows)
            yield pa.record_batch(
                {
                    "table": to_string_array(tables),
                    "id": pa.array(ids, pa.int64()),
                    "index": pa.array(indexes, pa.int64()),
                    "cells": pa.MapArray.from_arrays(
                        offsets, to_string_array(names), to_string_array(cells)
                    ),
                }
            )


def _flatten(members: dict[str, Any]) -> tuple[dict[str, str | None], dict[str, list]]:
    """Flatten one row into its encoded cells and its arrays, both keyed by dotted name."""
    cells, arrays, stack = {}, {}, [("", members)]
    while stack:
        prefix, members = stack.pop()
        for key, value in members.items():
            name, python_type = prefix + key, type(value)
            if python_type is str:
                cells[name] = _TEXT + value
            elif python_type is list:
                arrays[name] = arrays.get(name, []) + value
            elif python_type is dict and value:
                stack.append((f"{name}.", value))
            elif python_type is dict or value is None:
                cells.setdefault(name)
            else:
                cells[name] = _encode_cell(value)
    return cells, arrays


def _encode_cell(value: bool | Long | Double) -> str:
    if type(value) is bool:
        return _BOOLEAN + json.dumps(value)
    if type(value) is Long:
        return (_SHORT_INTEGER if len(value) < 16 else _LONG_INTEGER) + value
    mantissa, _, exponent = value.lower().partition("e")
    is_short = len(mantissa) < 16 and len(exponent.lstrip("+-")) < 3
    return (_FRACTION if is_short or repr(float(value)) == value else _TEXT) + value
