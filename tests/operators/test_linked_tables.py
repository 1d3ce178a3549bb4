import json

import pytest
from hypothesis import given

from nestmill.operators import (
    relationalize_json,
)
from tests.brute_force import count_relationalized_columns
from tests.support import JSON_RECORDS, rows, make_text_df

SCHEMA = (
    "id bigint, meta struct<name: string, tags: array<string>>, "
    "credits array<struct<id: string, roles: array<string>>>, "
    "grid array<array<int>>, stock map<string, struct<counts: array<int>>>"
)
RECORDS = [
    (
        1,
        ("a", ["x", None, "x"]),
        [("c", ["r", None]), None, ("d", [])],
        [[1, 2], [], None],
        {},
    ),
    (2, ("b", []), [], [], {"k": ([3, 4],), "K": None}),
    (3, None, None, None, None),
]


@pytest.fixture(scope="module")
def nested(spark):
    return spark.createDataFrame(RECORDS, SCHEMA)


def test_mixed_scalar_and_object_values_use_separate_columns(spark):
    lines = [
        '{"d": 1}',
        '{"d": "3:35"}',
        '{"d": {"min": 2}}',
        '{"n": 1}',
        '{"n": 1.5}',
        "broken",
    ]
    (root_df,) = relationalize_json(make_text_df(spark, lines), "text").values()
    assert root_df.dtypes == [("d", "string"), ("d.min", "bigint"), ("n", "double")]
    assert set(rows(root_df)) == {
        ("1", None, None),
        ("3:35", None, None),
        (None, 2, None),
        (None, None, 1.0),
        (None, None, 1.5),
    }
    assert root_df.count() == 5


@given(JSON_RECORDS)
def test_relationalize_json_matches_recursive_reference(spark, records):
    actual = {}
    for name, table_df in relationalize_json(
        make_text_df(spark, map(json.dumps, records)), "text"
    ).items():
        table_rows = rows(table_df)
        first_data_index = 0 if name == "root" else 2
        for column, values in list(zip(table_df.columns, zip(*table_rows)))[
            first_data_index:
        ]:
            if non_null_count := len(values) - values.count(None):
                actual[name, column] = (len(table_rows), non_null_count)
    assert actual == count_relationalized_columns(records)


def test_relationalize_json_preserves_large_integer_precision(spark):
    lines_df = make_text_df(spark, ['{"n": 9007199254740993}', '{"n": 0.5}'])
    assert rows(relationalize_json(lines_df, "text")["root"]) == [
        ("9007199254740993",),
        ("0.5",),
    ]
