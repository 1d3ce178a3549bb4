"""Tests for oversized valid JSON and numbers that lose precision as doubles, on synthetic data."""

import json

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from nestmill.functions import json_kind
from nestmill.json_reading import read_objects
from nestmill.operators import (
    count_values,
    drop_null_fields,
    flatten_json,
    infer_text_schema,
    json_to_table,
    relationalize_json,
    resolve_choice,
    skipped_json,
    unbox,
    unnest,
)
from tests.functions.test_json_values import INVALID_OBJECTS, VALID_OBJECTS
from tests.support import to_multiset, rows, make_text_df


def make_nested_json(depth, innermost="1"):
    return '{"a":' * depth + innermost + "}" * depth


LARGE_VALUES = [
    "9" * 1_400,
    make_nested_json(1_100, r'"\"]}\\"'),
    "[" * 1_100 + "]" * 1_100,
]
LARGE_OBJECTS = [
    f'{{"id": {n}, "x{n}": {value}}}' for n, value in enumerate(LARGE_VALUES)
]

NUMBER_LITERALS = {
    "12345678901234567890.5": "12345678901234567890.5",
    "7000000001.0": "7000000001.0",
    "7.000000001E9": "7000000001.0",
    "0.00001": "0.00001",
    "1e-7": "0.0000001",
    "1.50": "1.5",
    "-0.0": "0.0",
    "1e400": "1e400",
    "-1.2345678901234567890123e5": "-1.2345678901234567890123e5",
    "9" * 50: "9" * 50,
    '[1e400,"1e400"]': '[1e400,"1e400"]',
    '":1e400"': ":1e400",
}


def test_large_objects_are_not_flagged_as_malformed(spark):
    lines_df = make_text_df(
        spark, [*LARGE_OBJECTS, make_nested_json(30_000), json.dumps({"k" * 60_000: 1})]
    )
    assert rows(skipped_json(lines_df, "text")) == []
    assert flatten_json(lines_df, "text").select("line_id").distinct().count() == 5
    unboxed_df = unbox(
        lines_df.where("line_id < 4"), "text", "id string", malformed="broken"
    )
    assert rows(unboxed_df) == [
        (n, (text,), False) for n, text in enumerate(["0", "1", "2", None])
    ]


@pytest.mark.parametrize(
    "schema", [None, "x0 variant, x1 variant", "x0 string, x1 string"]
)
def test_large_values_are_not_truncated(spark, schema):
    df = json_to_table(
        make_text_df(spark, LARGE_OBJECTS), "text", schema, pinned="x1 string"
    )
    specs = [("x0", "cast:string"), ("x1", "cast:string")]
    resolved_df = resolve_choice(df.select("x0", "x1"), specs)
    assert rows(resolved_df) == [
        (LARGE_VALUES[0], None),
        (None, LARGE_VALUES[1]),
        (None, None),
    ]


def test_values_near_variant_depth_limit_are_not_truncated(spark):
    values = [
        make_nested_json(depth, inner)
        for depth in range(62, 67)
        for inner in ("1e400", "[]")
    ]
    df = json_to_table(
        make_text_df(spark, [make_nested_json(1, value) for value in values]),
        "text",
        "a variant",
    )
    assert [
        row.a for row in resolve_choice(df, [("a", "cast:string")]).collect()
    ] == values


def test_key_exceeding_spark_length_limit_fails_query(spark):
    with pytest.raises(
        SparkRuntimeException, match="cannot read this valid JSON object"
    ):
        json_to_table(
            make_text_df(spark, [json.dumps({"k" * 60_000: 1})]), "text", "a string"
        ).collect()


def test_deeply_nested_json_is_validated_like_shallow_json():
    def get_valid_positions(candidates):
        return [position for position, _ in read_objects(pa.array(candidates))]

    values = [
        text for text in VALID_OBJECTS + INVALID_OBJECTS if text and "}]" not in text
    ] + ["[1 2]", "{1: 2}"]
    shallow, deep = (
        [make_nested_json(depth, text) for text in values] for depth in (1, 30_000)
    )
    assert get_valid_positions(deep) == get_valid_positions(shallow) != []


def test_relationalizes_deeply_nested_records(spark):
    lines_df = make_text_df(spark, [LARGE_OBJECTS[0], make_nested_json(1_100, "[7]")])
    root_df, child_df = relationalize_json(lines_df, "text").values()
    path = ".".join("a" * 1_100)
    assert to_multiset(count_values(root_df)) == to_multiset(
        [(path, 2, 1), ("id", 2, 1), ("x0", 2, 1)]
    )
    assert [row[1:] for row in rows(child_df)] == [(0, 7)]


def test_key_count_is_not_limited(spark):
    line = json.dumps({f"k{i}": i for i in range(10_001)})
    lines_df = (
        make_text_df(spark, [line, '{"k0": 1, "never": null}'])
        .coalesce(1)
        .drop("line_id")
    )
    schema = infer_text_schema(lines_df, "text")
    assert len(schema) == 10_002
    counts_df = count_values(
        drop_null_fields(unnest(unbox(lines_df, "text", schema)), scan=False)
    )
    assert to_multiset(counts_df) == to_multiset(
        (f"text.k{n}", 2, 1 if n else 2) for n in range(10_001)
    )


@pytest.mark.parametrize("other", [None, "1", "1e2", '"x"', "12345678901234567890"])
def test_numeric_cast_is_independent_of_other_rows(spark, other):
    for literal, expected in [("215.9", None), ("9007199254740993", 9007199254740993)]:
        lines = [f'{{"d": {value}}}' for value in (literal, "0.5", other) if value]
        resolved_df = resolve_choice(
            json_to_table(make_text_df(spark, lines), "text"), [("d", "cast:long")]
        )
        assert resolved_df.first().d == expected


@pytest.mark.parametrize(
    "schema", [None, "n string", "n variant", "n string, more array<int>"]
)
def test_number_cast_to_string_is_lossless_and_canonical(spark, schema):
    df = json_to_table(
        make_text_df(spark, [f'{{"n": {n}}}' for n in NUMBER_LITERALS]), "text", schema
    )
    resolved_df = resolve_choice(df, [("n", "cast:string")])
    assert [row.n for row in resolved_df.collect()] == list(NUMBER_LITERALS.values())


def test_double_column_cast_to_string_uses_canonical_format(spark):
    df = json_to_table(
        make_text_df(spark, ['{"n": 7000000001.0}', '{"n": 1.50}']), "text"
    )
    assert df.dtypes[1] == ("n", "double")
    assert rows(resolve_choice(df, [("n", "cast:string")])) == [
        (0, "7000000001.0"),
        (1, "1.5"),
    ]


def test_overflowing_number_is_classified_as_double_not_object(spark):
    df = json_to_table(make_text_df(spark, ['{"n": 1e400}']), "text")
    assert rows(df.select(json_kind(df["n"]))) == [("double",)]
    for target_type in ("double", "long", "struct<a: int>"):
        assert rows(resolve_choice(df, [("n", f"cast:{target_type}")])) == [(0, None)]
