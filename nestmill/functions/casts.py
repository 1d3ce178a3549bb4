"""Lenient type conversion: a value that cannot be cast becomes null without affecting others."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from nestmill.columns import Field
from nestmill.functions.json_values import bind, json_text, raw_json
from nestmill.functions.text import format_double, read_bigint, read_double

CONTAINER_TYPES = (ArrayType, MapType, StructType)


def data_type(name: str | DataType) -> DataType:
    """The type for a name or DDL text in any case, such as ``Long`` or ``array<string>``."""
    return name if isinstance(name, DataType) else DataType.fromDDL(name)


def common_type(types: Iterable[DataType], *, small_integers: bool = False) -> DataType:
    """Return a type that all ``types`` widen to losslessly, falling back to string.

    Large bigints lose precision as doubles, so bigint only widens to double if ``small_integers``
    is set.
    """
    distinct = {dtype for dtype in types if not isinstance(dtype, NullType)}
    if len(distinct) <= 1:
        return distinct.pop() if distinct else NullType()
    if all(isinstance(dtype, IntegralType) for dtype in distinct):
        return LongType()
    if LongType() in distinct and not small_integers:
        return StringType()
    fits_double = all(
        isinstance(dtype, (IntegralType, FloatType, DoubleType)) for dtype in distinct
    )
    return DoubleType() if fits_double else StringType()


def convert(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value from ``source`` to ``target``, returning null if it cannot be converted.

    Strings and ``variant`` values are parsed strictly: ``"12.0"`` and ``12.5`` are not valid
    integers, and nothing is rounded. Doubles and decimals with a fractional part are not valid
    integers either. Containers are converted recursively, with struct fields matched by position.
    Other types follow Spark's ``try_cast``.
    """
    if source == target:
        return value
    match source, target:
        case _, NullType():
            return lit(None)
        case VariantType(), _:
            return _from_variant(value, target)
        case StructType(), StructType() if len(source) == len(target):
            child_cols = convert_fields(Field((), source, value).members(), target)
            return when(value.isNotNull(), struct(*child_cols))
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            return transform(value, lambda item: convert(item, from_type, to_type))
        case MapType(valueType=from_type), MapType(valueType=to_type) if (
            source.keyType == target.keyType
        ):
            return transform_values(
                value, lambda _, item: convert(item, from_type, to_type)
            )
        case StringType(), IntegralType():
            value = read_bigint(value)
        case StringType(), DoubleType() | FloatType():
            value = read_double(value)
        case FractionalType(), IntegralType():
            value = when(value % 1 == 0, value)
        case DoubleType(), StringType():
            return format_double(value)
    return value.try_cast(target)


def convert_field(field: Field, target: DataType) -> str | Column:
    """Return a select expression that casts a field to ``target`` and preserves its name."""
    if field.type == target:
        return field.unchanged
    return convert(field.value, field.type, target).alias(field.name)


def convert_fields(fields: Iterable[Field], target: StructType) -> list[str | Column]:
    """Cast and rename each field to match the field at the same position in ``target``."""
    return [
        (
            convert_field(field, target_field.dataType)
            if field.name == target_field.name
            else convert(field.value, field.type, target_field.dataType).alias(
                target_field.name
            )
        )
        for field, target_field in zip(fields, target)
    ]


def normalize_variant_nulls(value: Column, value_type: DataType) -> Column:
    """Recursively replace ``variant`` JSON nulls, which Spark treats as non-null, with SQL nulls."""
    match value_type:
        case _ if not has_variant(value_type):
            return value
        case StructType():
            child_cols = [
                (
                    normalize_variant_nulls(f.value, f.type).alias(f.name)
                    if has_variant(f.type)
                    else f.unchanged
                )
                for f in Field((), value_type, value).members()
            ]
            return when(value.isNotNull(), struct(*child_cols))
        case ArrayType(elementType=child_type):
            return transform(
                value, lambda item: normalize_variant_nulls(item, child_type)
            )
        case MapType(valueType=child_type):
            return transform_values(
                value, lambda _, item: normalize_variant_nulls(item, child_type)
            )
    return when(~is_variant_null(value), value)


def has_variant(value_type: DataType) -> bool:
    """Return whether a type is ``variant`` or contains one at any depth."""
    match value_type:
        case StructType():
            return any(has_variant(field.dataType) for field in value_type)
        case ArrayType(elementType=child_type) | MapType(valueType=child_type):
            return has_variant(child_type)
    return isinstance(value_type, VariantType)


def map_child_types(
    container: DataType, func: Callable[[DataType], DataType]
) -> DataType:
    """Apply ``func`` to a struct's field types, an array's element type or a map's value type."""
    match container:
        case ArrayType():
            return ArrayType(func(container.elementType))
        case MapType():
            return MapType(container.keyType, func(container.valueType))
    return StructType(
        [StructField(field.name, func(field.dataType)) for field in container]
    )


def _from_variant(value: Column, target: DataType) -> Column:
    if isinstance(target, CONTAINER_TYPES):
        shallow_type = map_child_types(target, lambda _: VariantType())
        container = when(raw_json(value).isNull(), value)
        return bind(
            container.try_cast(shallow_type),
            lambda col: convert(col, shallow_type, target),
        )
    if isinstance(target, IntegralType):
        integer = convert(value.try_cast("string"), StringType(), target)
        return when(schema_of_variant(value).isin("BIGINT", "STRING"), integer)
    return convert(json_text(value), StringType(), target)
