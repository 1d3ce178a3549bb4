import pytest
from pyspark.sql.functions import parse_json

from nestmill.functions import data_type, json_kind, json_text, parse_object
from tests.support import evaluate_column_function

VALID_OBJECTS = [
    "{}",
    ' \n{"a" : 1}\t',
    '{"b": {"c": [null, "]}"]}}',
    '{"corrupt": 1, "values": 2}',
]

# Synthetic inputs that are deliberately not valid JSON objects.
INVALID_OBJECTS = [
    None,
    "",
    "null",
    "1",
    '"{}"',
    "[]",
    "[{}]",
    '{"a": 1',
    '{"a": "x", "b": {"c": 1',
    '{"a": 1}}',
    '{"a": 1}]',
    '{"a": 1}]}',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}, null]}',
    '{"a": 1,}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": tru}',
    '{"z": "\\x"}',
    '{"z": "raw\ttab"}',
    '{"z": [1,]}',
    '{"a": 1 /* note */}',
]


@pytest.mark.parametrize(
    "as_type",
    ["struct<>", "a string", "map<string,string>", "map<string,variant>", "variant"],
)
def test_parse_object_accepts_only_a_single_valid_object(spark, as_type):
    def is_parsable(text):
        return parse_object(text, data_type(as_type)).isNotNull()

    candidates = VALID_OBJECTS + INVALID_OBJECTS
    assert [
        t
        for t, ok in zip(
            candidates, evaluate_column_function(spark, is_parsable, candidates)
        )
        if ok
    ] == VALID_OBJECTS


def test_json_kind_infers_type_from_literal_syntax(spark):
    cases = {
        "[]": "array",
        "false": "boolean",
        "-9223372036854775808": "long",
        "9223372036854775808": "double",
        "1.0": "double",
        "1e2": "double",
        "{}": "object",
        '"1"': "string",
        "null": None,
        None: None,
    }
    assert evaluate_column_function(
        spark, lambda t: json_kind(parse_json(t)), cases
    ) == list(cases.values())


def test_json_text_unquotes_strings_and_serializes_other_values(spark):
    cases = {
        '"a\\n\\u00e9"': "a\né",
        '"12"': "12",
        "12": "12",
        "7000000001.0": "7000000001.0",
        "9223372036854775808": "9223372036854775808",
        "true": "true",
        '{"a": [1, "x"]}': '{"a":[1,"x"]}',
        "null": None,
    }
    assert evaluate_column_function(
        spark, lambda t: json_text(parse_json(t)), cases
    ) == list(cases.values())
