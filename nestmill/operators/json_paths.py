"""Inspect JSON records with an unknown schema, path by path.

Spark's built-in functions expand one level at a time and lose the original formatting of numbers.
The two arbitrary-depth traversals therefore run in Python over Arrow batches, each as a single
narrow transformation. Top-level members are inspected entirely in the JVM.
"""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, from_json, transform_values
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from nestmill.columns import top_level_column, with_positional_names
from nestmill.functions import data_type, json_kind, parse_object
from nestmill.json_reading import Double, Long, read_objects, to_string_array
from nestmill.session import register_pickle_by_value

_LEAVES_PER_BATCH = 20_000

_JSON_TYPE_NAMES = {
    list: "array",
    bool: "boolean",
    Long: "long",
    Double: "double",
    dict: "object",
    str: "string",
    type(None): "null",
}


def json_members(df: DataFrame, column: str) -> DataFrame:
    """Explode a JSON string column into a (``field``, ``kind``) row per non-null top-level member."""
    passthrough_cols = [top_level_column(name) for name in df.columns if name != column]
    members = parse_object(
        top_level_column(column), MapType(StringType(), VariantType())
    )
    kinds = transform_values(members, lambda _, value: json_kind(value))
    exploded_df = df.select(*passthrough_cols, explode(kinds).alias("field", "kind"))
    return exploded_df.where(F.col("kind").isNotNull())


def flatten_json(df: DataFrame, column: str) -> DataFrame:
    """Explode a JSON string column into one row per leaf: ``path``, ``depth``, ``kind``, ``value``.

    Leaves are scalars, nulls and empty containers. Paths are JSON Pointers (RFC 6901). The value
    is the string content, the original number literal, ``true`` or ``false``, and otherwise null.
    Rows that do not contain a valid JSON object produce no output.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    leaf_schema = data_type("path string, depth bigint, kind string, value string")
    schema = StructType([*passthrough_fields, *leaf_schema])
    names = schema.names

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_cols, texts = batch.columns
            leaves = _iter_leaves(texts)
            while chunk := list(islice(leaves, _LEAVES_PER_BATCH)):
                rows, paths, depths, kinds, values = zip(*chunk)
                row_indices = pa.array(rows, pa.int32())
                columns = [col.take(row_indices) for col in passthrough_cols]
                columns += [to_string_array(paths), pa.array(depths, pa.int64())]
                columns += [to_string_array(kinds), to_string_array(values)]
                yield pa.record_batch(columns, names)

    register_pickle_by_value()
    reordered_df = df.select(
        *[top_level_column(field.name) for field in passthrough_fields],
        top_level_column(column),
    )
    return with_positional_names(reordered_df).mapInArrow(flatten_batches, schema)


def count_json_paths(df: DataFrame, column: str) -> DataFrame:
    """Count ``occurrences`` by path and JSON type (``kind``), including containers and nulls.

    ``steps`` is the path as an array of keys, with null representing array elements. Each batch
    is pre-aggregated map-side, so only a few rows per task are shuffled.
    """

    def count_batch_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(_iter_nodes(batch.column(0)))
            paths = to_string_array([json.dumps(path) for path, _ in counts])
            kinds = to_string_array(
                [_JSON_TYPE_NAMES[python_type] for _, python_type in counts]
            )
            occurrences = pa.array(list(counts.values()), pa.int64())
            yield pa.record_batch(
                [paths, kinds, occurrences], ["steps", "kind", "occurrences"]
            )

    register_pickle_by_value()
    return (
        df.select(top_level_column(column).alias("text"))
        .mapInArrow(count_batch_paths, "steps string, kind string, occurrences bigint")
        .groupBy("steps", "kind")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("steps", from_json("steps", "array<string>"))
    )


def _iter_nodes(texts: pa.Array) -> Iterator[tuple[tuple[str | None, ...], type]]:
    for _, record in read_objects(texts):
        containers = [((), record)]
        for path, container in containers:
            is_object = type(container) is dict
            for key, value in container.items() if is_object else enumerate(container):
                child_path = (*path, key if is_object else None)
                python_type = type(value)
                yield child_path, python_type
                if python_type is dict or python_type is list:
                    containers.append((child_path, value))


def _iter_leaves(texts: pa.Array) -> Iterator[tuple[int, str, int, str, str | None]]:
    for row_index, record in read_objects(texts):
        containers = deque([("", 1, record)])
        while containers:
            parent_path, depth, container = containers.popleft()
            is_object = type(container) is dict
            for key, value in container.items() if is_object else enumerate(container):
                segment = (
                    key.replace("~", "~0").replace("/", "~1") if is_object else key
                )
                path = f"{parent_path}/{segment}"
                kind = _JSON_TYPE_NAMES[type(value)]
                if isinstance(value, str):
                    yield row_index, path, depth, kind, value
                elif kind == "boolean":
                    yield row_index, path, depth, kind, "true" if value else "false"
                elif value:
                    containers.append((path, depth + 1, value))
                else:
                    yield row_index, path, depth, kind, None
