"""Test helpers for comparing DataFrames, inspecting query plans and injecting failures."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Use a small set of colliding keys so generated records have type conflicts at the same paths.
_KEYS = st.sampled_from(
    ["a", "A", "b", "a.b", "val", "id", "", "x/y~", "é `q`", "OBJECT<"]
)
_SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=3),
)
_VALUES = st.recursive(
    _SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_KEYS, children, max_size=3),
    max_leaves=6,
)
JSON_RECORDS = st.lists(
    st.dictionaries(_KEYS, _VALUES, max_size=4), min_size=3, max_size=8
)

# Make small tables execute like large ones: shuffle joins and no partition coalescing.
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(items) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset."""
    return Counter(
        map(_to_hashable, items.collect() if isinstance(items, DataFrame) else items)
    )


def make_text_df(spark, values, name="text") -> DataFrame:
    """Create a DataFrame with ``line_id`` and one string column."""
    return spark.createDataFrame(
        list(enumerate(values)), f"line_id bigint, {name} string"
    )


def evaluate_column_function(spark, function, values) -> list:
    """Apply a column function to each input string and return the results."""
    df = make_text_df(spark, values)
    return [row[0] for row in df.select(function(df["text"])).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def list_data_files(directory) -> list[Path]:
    """Recursively list the part files under a directory."""
    return sorted(Path(directory).rglob("part-*"))


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as plain tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, *, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names and rows as the DuckDB query result.

    Doubles are compared with a tolerance because summation order may differ.
    """
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    actual_rows, expected_rows = (
        [_to_hashable(row) for row in t.to_pylist()] for t in (df.toArrow(), expected)
    )
    if not ordered:
        actual_rows, expected_rows = sorted(actual_rows, key=repr), sorted(
            expected_rows, key=repr
        )
    assert len(actual_rows) == len(expected_rows)
    assert [pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)][
        :3
    ] == []


def parse_json_object(text: str | None) -> dict | None:
    """Parse ``text`` with Python's JSON parser; return None unless it is a valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_json_type(value) -> str:
    """Return the type name of a parsed JSON value."""
    if type(value) is int:
        return "long" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        list: "array",
        bool: "boolean",
        float: "double",
        dict: "object",
        str: "string",
    }
    return type_names.get(type(value), "null")


@contextmanager
def temporary_spark_conf(spark, settings):
    """Apply Spark session settings within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows while forcing every task to retry. The first attempt emits each
    batch with its rows reversed and then fails."""

    def fail_on_first_attempt(batches):
        if TaskContext.get().attemptNumber() > 0:
            yield from batches
            return
        for batch in batches:
            yield batch[::-1]
        raise RuntimeError("this attempt is lost on purpose")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return value


def _is_close(first, second) -> bool:
    if type(first) is not type(second):
        return False
    if isinstance(first, tuple):
        return len(first) == len(second) and all(map(_is_close, first, second))
    return (
        math.isclose(first, second, rel_tol=1e-12)
        if type(first) is float
        else first == second
    )
