import json

import pytest
from hypothesis import given

from nestmill.operators import (
    drop_null_fields,
    infer_json_schema,
    infer_text_schema,
    json_to_table,
    keep_json_objects,
    unbox,
    unnest,
)
from tests.support import JSON_RECORDS, rows, make_text_df


def test_unbox_keeps_and_flags_malformed_rows(spark):
    df = make_text_df(
        spark, ['{"a": "1", "A": 2, "b": "x"}', "{}", '{"a": 1', "null", None]
    )
    assert rows(unbox(df, "text", "a long, b long", malformed="broken")) == [
        (0, (1, None), False),
        (1, (None, None), False),
        (2, None, True),
        (3, None, True),
        (4, None, False),
    ]
    assert rows(json_to_table(df, "text", "b string")) == [(0, "x"), (1, None)]
    assert [row.line_id for row in keep_json_objects(df, "text").collect()] == [0, 1]


def test_unbox_replaces_nested_field_in_place(spark):
    df = spark.createDataFrame(
        [(('{"k": 1}', 5),), (None,)], "s struct<body: string, n: int>"
    )
    assert rows(unbox(df, "s.body")) == [(((1,), 5),), (None,)]


def test_unbox_parses_dynamic_keys_as_map(spark):
    df = make_text_df(spark, ['{"a": "1", "b": null, "c": [2]}'])
    assert rows(unbox(df, "text", "map<string,string>")) == [
        (0, {"a": "1", "b": None, "c": "[2]"})
    ]
    assert rows(unbox(df, "text", "map<string,int>")) == [
        (0, {"a": 1, "b": None, "c": None})
    ]
    with pytest.raises(TypeError, match="cannot unbox"):
        unbox(df, "text", "array<string>")


def test_type_mismatch_nulls_only_affected_value(spark):
    lines = [
        '{"items": [{"n": "1"}, 7, null, {"n": 2.0}], "z": 3}',
        '{"items": 1, "z": 4}',
    ]
    df = make_text_df(spark, lines)
    assert rows(json_to_table(df, "text", "items array<struct<n: long>>, z long")) == [
        (0, [(1,), None, None, (None,)], 3),
        (1, None, 4),
    ]


def test_inference_scans_all_rows_and_uses_variant_for_conflicts(spark):
    common_line = '{"id": 1, "price": 1, "none": null, "tags": [{"k": 1}]}'
    conflicting_line = '{"id": "x", "price": 1.5, "DECIMAL(1,0) `OBJECT<": true}'
    df = make_text_df(
        spark, [common_line] * 500 + [conflicting_line, '{"cut": 1', "[1]"]
    )
    assert [
        (f.name, f.dataType.simpleString()) for f in infer_json_schema(df, "text")
    ] == [
        ("DECIMAL(1,0) `OBJECT<", "boolean"),
        ("id", "variant"),
        ("none", "void"),
        ("price", "variant"),
        ("tags", "array<struct<k:bigint>>"),
    ]
    assert (
        "text.none"
        not in drop_null_fields(unnest(unbox(df, "text")), scan=False).columns
    )


def test_pinned_fields_override_inference_and_are_always_included(spark):
    df = make_text_df(spark, ['{"items": [{"id": "1", "extra": 2}], "other": 1}'])
    schema = infer_json_schema(
        df, "text", pinned="items array<struct<id: long>>, zip long"
    )
    assert schema.simpleString() == (
        "struct<items:array<struct<extra:bigint,id:bigint>>,other:bigint,zip:bigint>"
    )


def test_exceeding_max_keys_raises_instead_of_truncating(spark):
    df = make_text_df(spark, ['{"b": 1, "a": null}', '{"B": {}}'])
    assert infer_text_schema(df, "text").names == ["B", "a", "b"]
    with pytest.raises(ValueError, match="as a map"):
        infer_text_schema(df, "text", max_keys=2)


@given(JSON_RECORDS)
def test_arbitrary_records_parse_with_inferred_schema(spark, records):
    parsed_df = json_to_table(
        make_text_df(spark, map(json.dumps, records)).drop("line_id"), "text"
    )
    assert set(parsed_df.columns) == {key for record in records for key in record}
    for record, row in zip(records, rows(parsed_df), strict=True):
        non_null_columns = {
            name for name, value in zip(parsed_df.columns, row) if value is not None
        }
        assert non_null_columns == {
            key for key, value in record.items() if value is not None
        }


def test_json_nulls_in_variant_fields_become_sql_nulls(spark):
    df = make_text_df(spark, ['{"a": null, "b": [null], "c": {"k": null}}'])
    parsed_df = json_to_table(
        df, "text", "a variant, b array<variant>, c map<string,variant>"
    )
    assert rows(parsed_df) == [(0, None, [None], {"k": None})]
