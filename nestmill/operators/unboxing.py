"""Parse JSON objects stored as strings, using a declared or inferred schema."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    from_json,
    isnotnull,
    schema_of_variant_agg,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from nestmill.columns import FieldView, unique_column_name
from nestmill.functions import (
    convert,
    data_type,
    is_json_object,
    json_text,
    parse_object,
)
from nestmill.functions.casts import (
    CONTAINER_TYPES,
    convert_fields,
    normalize_variant_nulls,
    map_child_types,
)
from nestmill.functions.json_values import (
    RAW_KEY,
    bind,
    has_format_sensitive_number,
    try_parse_object,
)

# Decimals with up to this many digits round-trip through a double without loss.
_DOUBLE_DIGITS = 15


def unbox(
    df: DataFrame,
    path: str,
    schema: str | DataType | None = None,
    *,
    malformed: str | None = None,
) -> DataFrame:
    """Replace a JSON string field with the parsed object, preserving all rows.

    ``schema`` is a struct, or a map for dynamic keys. If omitted, it is inferred from all rows,
    which costs an extra pass. Keys are case-sensitive. A field that cannot be cast to its type
    becomes null without affecting the others. A string that is not exactly one valid JSON object
    becomes null and is flagged true in the column named by ``malformed``.
    """
    view, target = _parse_and_resolve_type(df, path, schema)
    json_field, parsed = view.find(path), view.top[-1]
    value = convert(parsed.value, parsed.type, target)
    is_malformed = json_field.value.isNotNull() & parsed.value.isNull()
    malformed_flag = is_malformed.alias(malformed) if malformed else None
    return view.rebuild(
        {json_field.path: value.alias(json_field.name), parsed.path: malformed_flag}
    )


def json_to_table(
    df: DataFrame,
    column: str,
    schema: str | StructType | None = None,
    *,
    pinned: str | StructType | None = None,
) -> DataFrame:
    """Expand a JSON string column into one column per field, dropping rows without a valid object.

    If ``schema`` is omitted, it is inferred from all rows, with type overrides from ``pinned``.
    """
    view, target = _parse_and_resolve_type(df, column, schema, pinned)
    *input_fields, parsed = view.top
    json_field = view.find(column)
    passthrough_columns = [
        field.unchanged for field in input_fields if field is not json_field
    ]
    parsed_columns = convert_fields(parsed.members(), target)
    return view.frame.where(parsed.value.isNotNull()).select(
        *passthrough_columns, *parsed_columns
    )


def keep_json_objects(df: DataFrame, path: str) -> DataFrame:
    """Keep rows where the field is a valid JSON object, leaving the string unchanged."""
    view = FieldView(df)
    return view.where(is_json_object(view.find(path).value))


def skipped_json(df: DataFrame, path: str) -> DataFrame:
    """Return the rows that the JSON readers skip, so that a load can account for every line.

    ``reason`` is ``blank``, ``no_object`` (does not start as a JSON object) or ``malformed``.
    """
    view = FieldView(df)
    text = view.find(path).value
    reason = (
        when(text.isNull() | text.rlike(r"\A\s*+\z"), "blank")
        .when(~text.rlike(r"\A\s*+\{"), "no_object")
        .when(~is_json_object(text), "malformed")
    )
    return view.adding([reason.alias("reason")]).where(isnotnull("reason"))


def with_parsed(
    df: DataFrame, path: str, parse: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``parse`` to a string field and append the result as the last column.

    Exploding a single-element array acts as an optimizer barrier. Spark would inline a plain
    projection into every downstream filter on it, parsing each string several times.
    """
    view = FieldView(df)
    parsed = explode(array(parse(view.find(path).value)))
    return view.adding([parsed.alias(unique_column_name(df, "parsed"))])


def infer_json_schema(
    df: DataFrame, path: str, pinned: str | StructType | None = None
) -> StructType:
    """Infer the merged schema of the JSON objects in all rows with a single aggregation.

    Fields are sorted by name. Fields with conflicting types are ``variant``, to be resolved with
    ``resolve_choice``, and all-null fields are ``void``. Low-precision decimals are ``double``,
    unless mixed with integers or higher-precision numbers that a double would round, in which case
    they stay ``variant``. Always-empty objects also stay ``variant``, because empty structs cannot
    be written to files.

    Fields in ``pinned`` always get their declared types and are included even if no record has
    them, so a job can rely on those fields while passing all others through.
    """
    view = FieldView(df)
    objects = parse_object(view.find(path).value, VariantType())
    merged_type = data_type(
        _as_ddl(view.frame.agg(schema_of_variant_agg(objects)).first()[0])
    )
    is_struct = isinstance(merged_type, StructType)
    inferred = (
        map_child_types(merged_type, _widen_raw_part_types)
        if is_struct
        else StructType()
    )
    return (
        inferred
        if pinned is None
        else _apply_type_overrides(inferred, data_type(pinned))
    )


def infer_text_schema(
    df: DataFrame, path: str, max_keys: int | None = None
) -> StructType:
    """Infer a schema with one field per top-level JSON key across all rows, sorted by name.

    Each field is a string, or ``void`` if it is always null. Exceeding ``max_keys``, if given,
    raises an error. This guards against objects with dynamic keys, which should be parsed as maps.
    """
    view = FieldView(df)
    parsed_map = _parse_leniently(
        view.find(path).value, MapType(StringType(), StringType())
    )
    keys_df = (
        view.frame.select(explode(parsed_map)).groupBy("key").agg(F.count("value"))
    )
    key_counts = sorted(
        keys_df.collect() if max_keys is None else keys_df.take(max_keys + 1)
    )
    if max_keys is not None and len(key_counts) > max_keys:
        raise ValueError(f"{path!r} has over {max_keys} keys; unbox it as a map")
    return StructType(
        [
            StructField(key, StringType() if count else NullType())
            for key, count in key_counts
        ]
    )


def _parse_and_resolve_type(
    df: DataFrame,
    path: str,
    schema: str | DataType | None,
    pinned: str | StructType | None = None,
) -> tuple[FieldView, DataType]:
    """Return a view with the parsed object as its last column, and that column's target type."""
    if schema is not None:
        target = data_type(schema)
        parse = partial(_parse_leniently, target=target)
    else:
        # Values always match their inferred types, so only pinned fields need lenient parsing.
        inferred = infer_json_schema(df, path)
        overrides = data_type(pinned or StructType())
        target = _apply_type_overrides(inferred, overrides)
        parse = partial(
            parse_object,
            as_type=_apply_type_overrides(inferred, overrides, _to_variant_type),
        )
    view = FieldView(with_parsed(df, path, parse))
    parsed = view.top[-1]
    normalized = normalize_variant_nulls(parsed.value, parsed.type).alias(parsed.name)
    return FieldView(view.rebuild({parsed.path: normalized})), target


def _parse_leniently(text: Column, target: DataType) -> Column:
    """Parse JSON into the structure of ``target``, reading scalars as strings to accept any value.

    The fast path fails when an expected nested container has a different type, and would round
    some numbers. Those few records fall back to a slower ``variant`` parse, which nulls only the
    mismatched field and preserves numeric precision.
    """
    if not isinstance(target, (StructType, MapType)):
        raise TypeError(f"cannot unbox an object into {target.simpleString()}")
    parse_type = _with_string_scalars(target)
    if isinstance(parse_type, StructType) and all(
        f.dataType == StringType() for f in parse_type
    ):
        # Use one expression for all fields so the plan stays small regardless of field count.
        variant_map = parse_object(text, MapType(StringType(), VariantType()))
        string_map = transform_values(variant_map, lambda _, value: json_text(value))
        fallback = from_json(to_json(string_map), parse_type)
    else:
        lenient_type = map_child_types(parse_type, _to_variant_type)
        fallback = bind(
            parse_object(text, lenient_type),
            lambda parsed: convert(parsed, lenient_type, parse_type),
        )
    return coalesce(
        when(~has_format_sensitive_number(text), try_parse_object(text, parse_type)),
        fallback,
    )


def _with_string_scalars(target: DataType) -> DataType:
    if isinstance(target, CONTAINER_TYPES):
        return map_child_types(target, _with_string_scalars)
    return target if isinstance(target, VariantType) else StringType()


def _to_variant_type(_: DataType) -> DataType:
    return VariantType()


def _as_ddl(variant_schema: str) -> str:
    """Convert a variant schema string to DDL, leaving backtick-quoted names unchanged.

    Spark merges integers and decimals into a decimal with precision of 20 or more. It merges all
    numbers into DOUBLE if any has an exponent, so DOUBLE does not identify the underlying types.
    """

    def rewrite_token(token: re.Match) -> str:
        if token["digits"]:
            return "DOUBLE" if int(token["digits"]) <= _DOUBLE_DIGITS else "VARIANT"
        return {"open": "VARIANT", "object": "STRUCT<"}.get(token.lastgroup, token[0])

    token_pattern = (
        r"`[^`]*`|(?P<open>OBJECT<>|\bDOUBLE(?=[,>]))"
        r"|(?P<object>OBJECT<)|DECIMAL\((?P<digits>\d+),\d+\)"
    )
    return re.sub(token_pattern, rewrite_token, variant_schema)


def _widen_raw_part_types(inferred: DataType) -> DataType:
    """Widen structs that wrap raw JSON (huge numbers or deeply nested values) to ``variant``."""
    if isinstance(inferred, StructType) and RAW_KEY in inferred.names:
        return VariantType()
    is_container = isinstance(inferred, CONTAINER_TYPES)
    return (
        map_child_types(inferred, _widen_raw_part_types) if is_container else inferred
    )


def _apply_type_overrides(
    inferred: DataType,
    pinned: DataType,
    transform: Callable[[DataType], DataType] = lambda dtype: dtype,
) -> DataType:
    """Override inferred types with those in ``pinned``, applying ``transform`` to each override."""
    if isinstance(inferred, ArrayType) and isinstance(pinned, ArrayType):
        return ArrayType(
            _apply_type_overrides(inferred.elementType, pinned.elementType, transform)
        )
    if isinstance(inferred, StructType) and isinstance(pinned, StructType):
        types = {field.name: field.dataType for field in inferred}
        for field in pinned:
            base_type = types.get(field.name, field.dataType)
            types[field.name] = _apply_type_overrides(
                base_type, field.dataType, transform
            )
        return StructType([StructField(name, dtype) for name, dtype in types.items()])
    return transform(pinned)
