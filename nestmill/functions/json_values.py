"""Strictly parse JSON objects and inspect JSON values stored as ``variant``.

A variant cannot represent every JSON value. Numbers that exceed decimal and double limits are
rounded, and Spark traverses variants recursively, so deep nesting would overflow the stack. Such
values are preserved as raw text in a ``{"$raw": "..."}`` wrapper, which ``json_kind`` and
``json_text`` unwrap transparently.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    expr,
    format_string,
    from_json,
    greatest,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    str_to_map,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from nestmill.functions.text import format_double

RAW_KEY = "$raw"
MAX_VARIANT_DEPTH = 64

# Randomized so that input text cannot spoof the end of the envelope it is parsed in.
_END_SENTINEL = secrets.token_hex(6)
_ENVELOPE_DEPTH = 2
_UNLIMITED_DEPTH = 2**31 - 1 - _ENVELOPE_DEPTH
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNumLen": str(_UNLIMITED_DEPTH),
    "maxStringLen": str(_UNLIMITED_DEPTH),
}

# The only size limit in Spark's JSON parser that is not configurable.
_MAX_KEY_LENGTH = 50_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?![-+.\deE])"
_VALUE_PREFIX_PATTERN = r"[:,\[]\s*+"

# Numbers that a variant would round, and numbers that a round trip through double would reformat.
_OVERSIZED_NUMBER_PATTERN = (
    r"-?+(?:[\d.]{39}|[\d.]{19,}+[eE]|[\d.]++[eE][+-]?+0*+(?:29\d|[3-9]\d\d|\d{4}))"
)
_FORMAT_SENSITIVE_NUMBER_PATTERN = (
    r"(?=[-\d])(?:-0\.0|-?+(?:[\d.]++[eE]|\d{8,}+\.|0\.000|(?=\d++\.)[\d.]{17}|\d{39}))"
)

# Inside a raw value, two Unicode noncharacters are placeholders for quote and backslash.
_ESCAPED, _STAND_INS = '"\\', "﷐﷑"

# Maps the first three letters of the type Spark reports for a variant to a JSON type name.
_TYPE_NAMES_BY_PREFIX = (
    "ARR:array,BOO:boolean,BIG:long,DEC:double,DOU:double,OBJ:object,STR:string"
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return transform(array(value), func)[0]


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON object, of any size or depth."""
    shortened = regexp_replace(
        text, rf'"[^"\\\x00-\x1f]{{{_MAX_KEY_LENGTH},}}+"(?=\s*:)', '""'
    )
    parseable = when(octet_length(text) > _MAX_KEY_LENGTH, shortened).otherwise(text)
    return _parse(text, parseable, StructType(), _UNLIMITED_DEPTH).isNotNull()


def parse_object(text: Column, as_type: DataType) -> Column:
    """Parse ``text`` if it is exactly one valid JSON object; otherwise return null.

    ``as_type`` is a struct, a map or ``variant``. A valid object is never silently discarded: the
    query fails if a field does not match its type, or if a key exceeds 50,000 characters.
    """
    error_message = format_string(
        "Spark cannot read this valid JSON object: %.80s", text
    )
    fallback = coalesce(
        try_parse_object(_wrap_deep_containers_as_raw(text), as_type),
        raise_error(error_message),
    )
    return coalesce(
        try_parse_object(text, as_type), when(is_json_object(text), fallback)
    )


def try_parse_object(text: Column, as_type: DataType) -> Column:
    """Parse in a single attempt, also returning null on a type mismatch or excessive nesting."""
    if '"variant"' not in as_type.json():
        return _parse(text, text, as_type, _UNLIMITED_DEPTH)
    next_oversized_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|(?!{_OVERSIZED_NUMBER_PATTERN})[-+.\deE]++)*+)({_NUMBER_PATTERN})'
    wrapped = regexp_replace(text, next_oversized_pattern, rf'$1{{"\{RAW_KEY}":"$2"}}')
    lossless_text = when(
        text.rlike(_VALUE_PREFIX_PATTERN + _OVERSIZED_NUMBER_PATTERN), wrapped
    ).otherwise(text)
    return _parse(text, lossless_text, as_type, MAX_VARIANT_DEPTH + 1)


def has_format_sensitive_number(text: Column) -> Column:
    """Return whether parsing fields as strings may format a number differently from ``json_text``."""
    return text.rlike(_VALUE_PREFIX_PATTERN + _FORMAT_SENSITIVE_NUMBER_PATTERN)


def raw_json(value: Column) -> Column:
    """Return the text inside a ``$raw`` wrapper, or null for any other variant."""
    return try_variant_get(value, f"$['{RAW_KEY}']", "string")


def json_kind(value: Column) -> Column:
    """Return the type name of a JSON value, or null if the value is null.

    The name is ``array``, ``boolean``, ``long``, ``double``, ``object`` or ``string``. A long is a
    64-bit integer written without a fraction or exponent; all other numbers are doubles.
    """
    type_names = str_to_map(lit(_TYPE_NAMES_BY_PREFIX))
    raw = raw_json(value)
    type_name = try_element_at(type_names, substring(schema_of_variant(value), 1, 3))
    return (
        when(raw.isNull(), type_name)
        .when(raw.startswith("{"), "object")
        .when(raw.startswith("["), "array")
        .otherwise("double")
    )


def json_text(value: Column) -> Column:
    """Return a string value unquoted, or serialize any other value as JSON.

    Numeric values are preserved. Numbers with a fraction or exponent use plain notation without
    trailing zeros if they fit in 38 digits, and keep a ``.0`` suffix if they are whole.
    """
    text = value.try_cast("string")
    unwrapped = regexp_replace(text, rf'\{{"\{RAW_KEY}":"([^"]*+)"\}}', "$1")

    def format_by_schema(schema: Column) -> Column:
        is_whole_decimal = (
            schema.startswith("DECIMAL") & text.try_cast("bigint").isNotNull()
        )
        return (
            when(schema.isin("STRING", "BIGINT"), text)
            .when(schema == "DOUBLE", format_double(value.try_cast("double")))
            .when(is_whole_decimal, concat(text, lit(".0")))
            .when(text.contains(RAW_KEY), translate(unwrapped, _STAND_INS, _ESCAPED))
            .otherwise(text)
        )

    return bind(schema_of_variant(value), format_by_schema)


def _parse(
    text: Column, preprocessed: Column, as_type: DataType, max_depth: int
) -> Column:
    """Parse a JSON object inside an envelope to detect trailing content.

    Spark's parser stops after the first value and ignores the rest. The envelope's end sentinel is
    only reached if nothing follows the object.
    """
    envelope_type = (
        StructType()
        .add("values", ArrayType(as_type))
        .add(_END_SENTINEL, BooleanType())
        .add("corrupt", StringType())
    )
    envelope_json = concat(
        lit('{"values":['), preprocessed, lit(f'],"{_END_SENTINEL}":true}}')
    )

    def extract_single_value(envelope: Column) -> Column:
        is_valid = envelope[_END_SENTINEL] & envelope["corrupt"].isNull()
        return when(is_valid & (size(envelope["values"]) == 1), envelope["values"][0])

    options = {
        **_STRICT_JSON_OPTIONS,
        "maxNestingDepth": str(max_depth + _ENVELOPE_DEPTH),
    }
    parsed = bind(
        from_json(envelope_json, envelope_type, options), extract_single_value
    )
    return when(text.rlike(r"\A\s*+\{"), parsed)


def _wrap_deep_containers_as_raw(text: Column) -> Column:
    """Wrap containers nested deeper than ``MAX_VARIANT_DEPTH`` in ``$raw``. Expects valid JSON."""
    tokens = regexp_extract_all(
        text, lit(rf'(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|.'), 0
    )

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        new_depth = (
            depth + token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")
        )
        raw_token = concat(
            when(depth == MAX_VARIANT_DEPTH, f'{{"{RAW_KEY}":"').otherwise(""),
            translate(token, _ESCAPED + "\t\n\r", _STAND_INS),
            when(new_depth == MAX_VARIANT_DEPTH, '"}').otherwise(""),
        )
        output = when(
            greatest(depth, new_depth) > MAX_VARIANT_DEPTH, raw_token
        ).otherwise(token)
        return struct(
            new_depth.alias("depth"), concat(acc["text"], output).alias("text")
        )

    return aggregate(tokens, expr("struct(0 AS depth, '' AS text)"), append_token)[
        "text"
    ]
