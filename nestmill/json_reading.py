"""Parse JSON objects of any nesting depth in Python, preserving each number's original text."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


class Long(str):
    """The original text of a 64-bit integer."""


class Double(str):
    """The original text of a number that is not a 64-bit integer."""


def read_objects(texts: pa.Array) -> Iterator[tuple[int, dict[str, Any]]]:
    """Yield the index and parsed value of each string that is exactly one valid JSON object."""
    decoder = json.JSONDecoder(
        parse_int=_parse_integer, parse_float=Double, parse_constant=_reject_constant
    )
    for index, text in enumerate(texts.to_pylist()):
        try:
            value = _decode(decoder, text or "")
        except ValueError:
            continue
        if type(value) is dict:
            yield index, value


def to_string_array(texts: Sequence[str | None]) -> pa.Array:
    """Convert strings to an Arrow array, replacing unpaired surrogates with ``?`` as Spark does."""
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )


def _decode(decoder: json.JSONDecoder, text: str) -> Any:
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_without_recursion(decoder, text)


def _decode_without_recursion(decoder: json.JSONDecoder, text: str) -> Any:
    """Parse containers with an explicit stack, using the decoder only for keys and scalars."""
    pos = _WHITESPACE_PATTERN.match(text).end()

    def try_consume(delimiter: str) -> bool:
        nonlocal pos
        if matched := text.startswith(delimiter, pos):
            pos = _WHITESPACE_PATTERN.match(text, pos + 1).end()
        return matched

    def parse_next_value() -> Any:
        nonlocal pos
        if try_consume("{"):
            return {}
        if try_consume("["):
            return []
        scalar, end = decoder.raw_decode(text, pos)
        pos = _WHITESPACE_PATTERN.match(text, end).end()
        return scalar

    root = parse_next_value()
    stack = [root] if type(root) in (dict, list) else []
    while stack:
        container = stack[-1]
        if try_consume("}" if type(container) is dict else "]"):
            stack.pop()
            continue
        if container and not try_consume(","):
            raise ValueError(f"expected a comma at {pos}")
        value = parse_next_value()
        if type(container) is list:
            container.append(value)
        elif type(key := value) is str and try_consume(":"):
            container[key] = value = parse_next_value()
        else:
            raise ValueError(f"expected a key at {pos}")
        if type(value) in (dict, list):
            stack.append(value)
    if pos < len(text):
        raise ValueError(f"extra text at {pos}")
    return root


def _parse_integer(written: str) -> str:
    fits_int64 = len(written) < 19 or (
        len(written) <= 20 and -(2**63) <= int(written) < 2**63
    )
    return Long(written) if fits_int64 else Double(written)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
