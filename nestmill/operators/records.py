"""Apply user-defined Python functions to records or individual values.

Rows are transferred in Arrow batches, so nulls arrive as ``None`` and 64-bit integers stay exact.
Variant fields are decoded to plain Python values. Python functions are opaque to Spark's
optimizer, so logic that can be written as a column expression is much faster that way.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from nestmill.columns import FieldView, with_positional_names
from nestmill.functions import common_type, data_type
from nestmill.operators.variant_values import from_variants, to_variants
from nestmill.session import register_pickle_by_value

Record = dict[str, Any]


def filter_records(df: DataFrame, keep: Callable[[Record], bool]) -> DataFrame:
    """Filter records with the ``keep`` predicate, which receives each record as a dict."""
    input_schema = df.schema

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = [
                bool(keep(record)) for record in _batch_to_records(batch, input_schema)
            ]
            yield batch.filter(pa.array(mask, pa.bool_()))

    register_pickle_by_value()
    return with_positional_names(df).mapInArrow(filter_batches, df.schema)


def map_records(
    df: DataFrame,
    func: Callable[[Record], Record],
    adds: str | StructType | None = None,
    *,
    keep: Callable[[Record], bool] | None = None,
) -> DataFrame:
    """Transform each record with ``func``, which takes and returns a dict.

    ``adds`` declares the fields that ``func`` may add or change the type of; they are null in
    records that omit them. An undeclared field raises an error instead of being silently dropped;
    use ``infer_added_fields`` to discover them. If the ``keep`` predicate is given, records are
    filtered first, in the same round trip to the Python worker.
    """
    declared_fields = [*df.schema, *(data_type(adds) if adds else [])]
    output_schema = StructType(
        list({field.name: field for field in declared_fields}.values())
    ).toNullable()
    input_schema = df.schema
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = to_variants(output_schema)
        for batch in batches:
            records = [
                func(r)
                for r in _batch_to_records(batch, input_schema)
                if keep is None or keep(r)
            ]
            undeclared = set().union(*records).difference(arrow_schema.names)
            if undeclared:
                raise ValueError(f"declare the added fields {sorted(undeclared)}")
            yield pa.RecordBatch.from_pylist(list(map(encode, records)), arrow_schema)

    register_pickle_by_value()
    return with_positional_names(df).mapInArrow(map_batches, output_schema)


def infer_added_fields(df: DataFrame, func: Callable[[Record], Record]) -> StructType:
    """Infer the fields that ``func`` adds, sorted by name, by running it on every record."""
    input_schema = df.schema

    def infer_batch_fields(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                func(record) for record in _batch_to_records(batch, input_schema)
            ]
            for name in set().union(*records).difference(input_schema.names):
                inferred_type = from_arrow_type(
                    pa.infer_type([record.get(name) for record in records])
                )
                yield pa.record_batch(
                    {"field": [StructField(name, inferred_type).json()]}
                )

    register_pickle_by_value()
    fields_df = (
        with_positional_names(df)
        .mapInArrow(infer_batch_fields, "field string")
        .distinct()
    )
    observed_types = defaultdict(list)
    for (field_json,) in fields_df.collect():
        field = StructField.fromJson(json.loads(field_json))
        observed_types[field.name].append(field.dataType)
    # Arrow raises rather than rounding a large integer to a double, so precision is never silently lost.
    types = {
        name: common_type(observed_types[name], small_integers=True)
        for name in sorted(observed_types)
    }
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def map_values(
    df: DataFrame,
    func: Callable[[Any], Any],
    result_type: str | DataType,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add columns computed by ``func``; ``columns`` maps each output name to its source path.

    Nulls propagate without calling ``func``. All columns share one round trip to the Python worker.
    """
    spark_type = data_type(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_func(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if v is None else func(v) for v in _to_python_values(values)],
            arrow_type,
        )

    register_pickle_by_value()
    view = FieldView(df)
    return view.adding(
        apply_func(view.find(path).value).alias(name) for name, path in columns.items()
    )


def _batch_to_records(batch: pa.RecordBatch, schema: StructType) -> list[Record]:
    names = schema.names
    decode = from_variants(schema)
    return [
        decode(dict(zip(names, row)))
        for row in zip(*map(_to_python_values, batch.columns))
    ]


def _to_python_values(column: pa.Array) -> list[Any]:
    """Convert an Arrow array to a list, using a much faster NumPy path for strings and integers."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_pylist(maps_as_pydicts="lossy")
