"""Parse numbers from raw strings. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, substr, substring, when

# Spark's casts also accept "NaN", "1d" and "0x1p3", and trim control characters. These patterns
# match only plain ASCII numbers.
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def read_bigint(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding whitespace."""
    # The cast is already strict when there is nothing to trim; skipping the regex halves the runtime.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("+", ":") & last_byte.between(b"0", b"9")
    return when(is_trimmed | text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def read_double(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent, but no thousands separators."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def format_double(number: Column) -> Column:
    """Format a double with at least one decimal place.

    Scientific notation is used only for very small or very large magnitudes.
    """
    decimal = number.try_cast("decimal(38,18)")
    plain_notation = regexp_replace(decimal.try_cast("string"), r"(?<=\d)0+\z", "")
    return when(decimal.cast("double") == number, plain_notation).otherwise(
        number.cast("string")
    )


def chop(text: Column, count: int = 1) -> Column:
    """Remove the first ``count`` code points, for example to strip a currency symbol."""
    return substr(text, lit(count + 1))
