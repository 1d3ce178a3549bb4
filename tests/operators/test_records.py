from datetime import datetime

import pytest
from pyspark.errors import PythonException

from nestmill.operators import (
    filter_records,
    infer_added_fields,
    map_records,
    map_values,
)
from tests.support import rows, make_text_df

MAX_BIGINT = 2**63 - 1
SCHEMA = (
    "id bigint, `a.b` string, tags array<string>, s struct<x: double>, at timestamp_ntz"
)
RECORDS = [
    (MAX_BIGINT, "é😀", ["t", None], (1.5,), datetime(2025, 1, 2, 3, 4, 5, 6)),
    (None, None, None, None, None),
    (MAX_BIGINT - 1, "", [], (None,), None),
]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(RECORDS, SCHEMA).coalesce(1)


def test_python_round_trip_preserves_values(records):
    assert rows(map_records(records, lambda record: record)) == RECORDS
    assert rows(filter_records(records, lambda record: True)) == RECORDS


def test_predicates_receive_nulls_and_exact_integers(records):
    assert rows(filter_records(records, lambda r: r["id"] is None)) == [RECORDS[1]]
    assert rows(filter_records(records, lambda r: r["id"] == MAX_BIGINT - 1)) == [
        RECORDS[2]
    ]
    assert rows(filter_records(records, lambda r: r["s"] and r["s"]["x"])) == [
        RECORDS[0]
    ]


def test_conditionally_added_field_defaults_to_null(records):
    def add_flag(record):
        if record["a.b"]:
            record["marked"] = True
        return record

    flagged_df = map_records(
        records, add_flag, adds="marked boolean", keep=lambda r: r["id"]
    )
    assert rows(flagged_df) == [(*RECORDS[0], True), (*RECORDS[2], None)]
    assert (
        rows(
            map_records(records, add_flag, adds="marked boolean", keep=lambda r: False)
        )
        == []
    )
    with pytest.raises(PythonException, match="declare the added fields"):
        map_records(records, add_flag).collect()


def test_declared_field_can_change_type(records):
    cast_df = map_records(
        records.select("id"), lambda r: {"id": str(r["id"])}, adds="id string"
    )
    assert rows(cast_df) == [(str(MAX_BIGINT),), ("None",), (str(MAX_BIGINT - 1),)]


def test_map_values_adds_columns_and_skips_nulls(records):
    lengths_df = map_values(
        records, len, "int", {"letters": "`a.b`", "tag count": "tags"}
    )
    assert lengths_df.columns == [*records.columns, "letters", "tag count"]
    assert [row[-2:] for row in rows(lengths_df)] == [(2, 2), (None, None), (0, 0)]


def test_infers_fields_added_only_to_last_record(spark):
    def add_fields(record):
        if record["id"] == 999:
            return {**record, "size": 0.5, "tags": ["last"]}
        return {**record, "size": 1 if record["id"] == 0 else None}

    df = spark.range(1000, numPartitions=4)
    mapped_df = map_records(df, add_fields, infer_added_fields(df, add_fields))
    assert mapped_df.dtypes == [
        ("id", "bigint"),
        ("size", "double"),
        ("tags", "array<string>"),
    ]
    assert rows(mapped_df.dropna(subset="size")) == [
        (0, 1.0, None),
        (999, 0.5, ["last"]),
    ]


def test_variant_fields_are_passed_as_native_python_values(spark):
    def transform_record(record):
        if isinstance(record["v"], list):
            record["v"].append(None)
        return {**record, "kind": type(record["v"]).__name__}

    json_values = [
        "9007199254740993",
        '"x"',
        "12345678901234567890.5",
        "[1]",
        "[1]",
        None,
    ]
    df = make_text_df(spark, json_values).selectExpr("parse_json(text) AS v")
    mapped_df = map_records(df, transform_record, "kind string").selectExpr(
        "kind", "to_json(v)"
    )
    expected_types = ["int", "str", "Decimal", "list", "list", "NoneType"]
    assert rows(mapped_df) == list(
        zip(expected_types, [*json_values[:3], "[1,null]", "[1,null]", None])
    )
