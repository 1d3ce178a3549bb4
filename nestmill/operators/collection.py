"""Collections of named tables, returned by operators with multiple outputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nestmill.columns import FieldView
from nestmill.functions.casts import common_type, convert_field


class Tables(dict[str, DataFrame]):
    """DataFrames keyed by name. List names with ``keys()`` and get one with ``tables[name]``."""

    def __missing__(self, name: str) -> DataFrame:
        raise KeyError(f"no table {name!r} among {list(self)}")


def table_pair(
    first_name: str, first_df: DataFrame, second_name: str, second_df: DataFrame
) -> Tables:
    """Return the two outputs of a split as ``Tables``. Their names must differ."""
    if first_name == second_name:
        raise ValueError(f"both tables are named {first_name!r}")
    return Tables({first_name: first_df, second_name: second_df})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_widening(
    dfs: Sequence[DataFrame], small_integers: Container[str] = ()
) -> DataFrame:
    """Union like ``union_all``, but match names case-sensitively and widen conflicting types.

    A mix of bigint and double widens to string, except for columns listed in ``small_integers``.
    """
    if len(dfs) == 1:
        return dfs[0]
    types_by_column = defaultdict(list)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name].append(field.dataType)
    target_types = {
        name: common_type(types, small_integers=name in small_integers)
        for name, types in types_by_column.items()
    }
    aligned_dfs = []
    for view in map(FieldView, dfs):
        columns = dict.fromkeys(target_types, lit(None))
        columns.update(
            {
                field.name: convert_field(field, target_types[field.name])
                for field in view.top
            }
        )
        aligned_dfs.append(view.frame.select(*columns.values()))
    return reduce(DataFrame.union, aligned_dfs).toDF(*target_types)


def stack_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union all tables in a collection, prepending a column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    )
