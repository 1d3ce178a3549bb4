from datetime import date

import pytest
from pyspark.sql.functions import parse_json
from pyspark.sql.types import LongType, StringType, VariantType

from nestmill.functions import common_type, convert, data_type
from tests.support import evaluate_column_function


def test_type_names_are_case_insensitive(spark):
    assert {data_type(name) for name in ("Long", "long", "BIGINT", LongType())} == {
        LongType()
    }


@pytest.mark.parametrize(
    "types, expected",
    [
        ([], "void"),
        (["void", "boolean"], "boolean"),
        (["int", "bigint"], "bigint"),
        (["int", "double"], "double"),
        (["bigint", "double"], "string"),
        (["bigint", "boolean"], "string"),
    ],
)
def test_common_type(spark, types, expected):
    assert common_type(map(data_type, types)).simpleString() == expected


@pytest.mark.parametrize(
    "target, values, expected",
    [
        ("int", ["7", "3000000000", "x"], [7, None, None]),
        ("date", ["2025-03-04", "soon"], [date(2025, 3, 4), None]),
        ("boolean", ["true", "perhaps"], [True, None]),
    ],
)
def test_invalid_string_casts_return_null(spark, target, values, expected):
    converted = evaluate_column_function(
        spark, lambda text: convert(text, StringType(), data_type(target)), values
    )
    assert converted == expected


@pytest.mark.parametrize(
    "target, values, expected",
    [
        (
            "long",
            ["1", '" 2 "', "3.0", "4.5", "true", "[5]"],
            [1, 2, None, None, None, None],
        ),
        ("double", ["1", '"2.5"', '"NaN"', "{}"], [1.0, 2.5, None, None]),
        (
            "array<long>",
            ['[1, "2", "x", null]', '"[1]"', "[]"],
            [[1, 2, None, None], None, []],
        ),
        (
            "map<string,long>",
            ['{"a": "1", "b": []}', "[]"],
            [{"a": 1, "b": None}, None],
        ),
        (
            "a long, A string",
            ['{"A": 1}', "{}", "null"],
            [(None, "1"), (None, None), None],
        ),
    ],
)
def test_variants_are_cast_element_wise(spark, target, values, expected):
    def parse_and_convert(text):
        return convert(parse_json(text), VariantType(), data_type(target))

    assert evaluate_column_function(spark, parse_and_convert, values) == expected
