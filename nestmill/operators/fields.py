"""Select, drop, rename, split and flatten fields by path.

A path is a column name or a dotted reference to a nested struct field. Use backticks to quote names
that contain dots. Each operator is a single projection, so it also works on streaming DataFrames.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from nestmill.columns import FieldView, Paths, as_list, split_path
from nestmill.operators.collection import Tables, table_pair


def select_fields(df: DataFrame, paths: Paths) -> DataFrame:
    """Select the listed fields, preserving schema order and struct nesting."""
    view = FieldView(df)
    selected = [view.find(path) for path in as_list(paths)]
    return view.rebuild(
        {field.path: field.unchanged for field in selected}, keep_others=False
    )


def drop_fields(df: DataFrame, paths: Paths) -> DataFrame:
    """Drop the listed fields and any structs left empty as a result."""
    view = FieldView(df)
    return view.rebuild({view.find(path).path: None for path in as_list(paths)})


def rename_field(df: DataFrame, path: str, new_name: str) -> DataFrame:
    """Rename a field, preserving its position in the schema.

    ``new_name`` is either a name, backtick-quoted if it contains dots, or the full new path. Use
    ``apply_mapping`` to move a field into another struct.
    """
    view = FieldView(df)
    field = view.find(path)
    parent = field.path[:-1]
    *new_parent, name = split_path(new_name)
    if new_parent and tuple(new_parent) != parent:
        raise ValueError(
            f"{new_name!r} is not beside {path!r}; backquote a name that holds dots"
        )
    parent_schema = df.schema
    for segment in parent:
        parent_schema = parent_schema[segment].dataType
    if name != field.name and name in parent_schema.names:
        raise ValueError(f"cannot rename {path!r}: a field {name!r} exists already")
    return view.rebuild({field.path: field.value.alias(name)})


def split_fields(
    df: DataFrame, paths: Paths, selected_name: str, remaining_name: str
) -> Tables:
    """Split into one table of the listed fields and one of the rest. Both keep every row."""
    return table_pair(
        selected_name, select_fields(df, paths), remaining_name, drop_fields(df, paths)
    )


def unnest(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into top-level columns named by their dotted paths.

    Arrays and maps are unchanged; use ``relationalize`` to turn those into tables.
    """
    view = FieldView(df)
    leaves = view.leaves()
    names = [leaf.dotted for leaf in leaves]
    if names == df.columns:
        return df
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"flattening would give several columns named {duplicates}")
    return view.frame.select([leaf.source for leaf in leaves]).toDF(*names)
