"""Convert the ``variant`` values in records to and from plain Python values.

Arrow batches store a variant as a pair of byte strings. Fractional numbers decode to ``Decimal``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal
from functools import lru_cache
from typing import Any

from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantVal

from nestmill.functions.casts import has_variant

Converter = Callable[[Any], Any]

_SCALAR_CACHE_SIZE = 10_000


def from_variants(data_type: DataType) -> Converter:
    """Return a converter that decodes the variants in a value of ``data_type``."""

    def decode(value: bytes, metadata: bytes) -> Any:
        return VariantVal(value, metadata).toPython()

    decode_cached = lru_cache(_SCALAR_CACHE_SIZE)(decode)

    def decode_variant(encoded: dict[str, bytes]) -> Any:
        # User code may mutate dicts and lists, so records must not share cached containers.
        value = decode_cached(**encoded) if len(encoded["value"]) < 100 else []
        return decode(**encoded) if isinstance(value, (dict, list)) else value

    return _build_variant_converter(data_type, decode_variant)


def to_variants(data_type: DataType) -> Converter:
    """Return a converter that encodes values as variants wherever ``data_type`` declares one."""

    @lru_cache(_SCALAR_CACHE_SIZE)
    def encode_variant(text: str) -> dict[str, bytes]:
        variant = VariantVal.parseJson(text)
        return {"value": variant.value, "metadata": variant.metadata}

    return _build_variant_converter(
        data_type, lambda value: encode_variant(_as_json(value))
    )


def _build_variant_converter(data_type: DataType, convert: Converter) -> Converter:
    match data_type:
        case _ if not has_variant(data_type):
            return lambda value: value
        case StructType():
            variant_fields = [
                field for field in data_type if has_variant(field.dataType)
            ]
            converters = {
                field.name: _build_variant_converter(field.dataType, convert)
                for field in variant_fields
            }
            return lambda row: row and row | {
                k: converter(row.get(k)) for k, converter in converters.items()
            }
        case ArrayType():
            converter = _build_variant_converter(data_type.elementType, convert)
            return lambda items: items and [converter(item) for item in items]
        case MapType():
            converter = _build_variant_converter(data_type.valueType, convert)
            return lambda entries: entries and {
                key: converter(item) for key, item in entries.items()
            }
    return lambda value: None if value is None else convert(value)


def _as_json(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{_as_json(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return f"{value:f}" if isinstance(value, Decimal) else json.dumps(value)
