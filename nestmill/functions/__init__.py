"""Column expressions that use only Spark built-in functions and run inside the JVM."""

from nestmill.functions.casts import common_type, convert, data_type
from nestmill.functions.json_values import (
    is_json_object,
    json_kind,
    json_text,
    parse_object,
)
from nestmill.functions.text import chop, read_bigint, read_double

__all__ = [
    "chop",
    "common_type",
    "convert",
    "data_type",
    "is_json_object",
    "json_kind",
    "json_text",
    "parse_object",
    "read_bigint",
    "read_double",
]
