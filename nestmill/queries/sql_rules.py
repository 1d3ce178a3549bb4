"""DuckDB expressions that mirror the library's string and JSON parsing rules."""

from __future__ import annotations

_SPACE = r"[ \t\n\x0B\f\r]*"
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def as_bigint(expr: str) -> str:
    """Build SQL that parses a string as a BIGINT, yielding null if invalid."""
    return f"TRY_CAST(regexp_extract({expr}, '^{_SPACE}({_INTEGER}){_SPACE}$', 1) AS BIGINT)"


def as_double(expr: str) -> str:
    """Build SQL that parses a string as a finite DOUBLE, yielding null if invalid."""
    number = f"TRY_CAST(regexp_extract({expr}, '^{_SPACE}({_DECIMAL}){_SPACE}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def as_object(expr: str) -> str:
    """Build SQL that parses a string as JSON, yielding null unless it is a valid object."""
    is_object = f"json_valid({expr}) AND regexp_matches({expr}, '^\\s*[{{]')"
    return f"CAST(CASE WHEN {is_object} THEN {expr} END AS JSON)"


def json_type_of(expr: str) -> str:
    """Build SQL for the type name of a JSON value, yielding null if it is null or missing."""
    return f"""CASE json_type({expr})
        WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'long'
        WHEN 'UBIGINT' THEN if(TRY_CAST({expr} AS BIGINT) IS NULL, 'double', 'long')
        WHEN 'DOUBLE' THEN 'double' WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' END"""
