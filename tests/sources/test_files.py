import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from nestmill.operators import resolve_choice
from nestmill.sources import (
    json_records,
    read_csv,
    read_json,
)
from tests.support import to_multiset, temporary_spark_conf, rows


def write(directory, files):
    for name, lines in files.items():
        (directory / name).write_text("\n".join(lines))
    return [str(directory / name) for name in files]


def test_read_json_infers_schema_across_all_files(spark, tmp_path):
    # The truncated line is synthetic test data.
    first_lines = ['{"id": 1, "n": 1}', "", '{"id": ']
    second_lines = ['{"id": "x", "late": true}']
    df = read_json(
        spark, write(tmp_path, {"a.json": first_lines, "b.json": second_lines})
    )
    assert df.dtypes == [("id", "variant"), ("late", "boolean"), ("n", "bigint")]
    resolved_df = resolve_choice(df, [("id", "cast:long")])
    assert to_multiset(resolved_df) == to_multiset([(1, None, 1), (None, True, None)])


def test_read_json_enforces_pinned_field_types(spark, tmp_path):
    lines = ['{"id": 1.5, "tags": "x", "other": 1}', '{"id": 2, "tags": ["3", "y"]}']
    pinned_schema = "id bigint, tags array<int>, absent string"
    df = read_json(spark, write(tmp_path, {"a.json": lines}), pinned=pinned_schema)
    assert df.columns == ["id", "other", "tags", "absent"]
    assert rows(df) == [(None, 1, None, None), (2, None, [3, None], None)]


def test_read_json_handles_mixed_file_layouts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_records, "LINES_PER_CHUNK", 4)
    records = [
        {"n": n, "s": '}{"\\' * (n % 3), "o": [{"k": {}}] * (n % 4)} for n in range(40)
    ]
    files = {
        "array": [json.dumps(records[:3])],
        "pretty_array": [json.dumps(records[3:35], indent=2)],
        "object": ["", json.dumps(records[35], indent=2)],
        "two_lines": [json.dumps(records[36]).replace(', "o"', ',\n"o"')],
        "lines": ['{"n": "cut off', *map(json.dumps, records[37:])],
        "empty": ["[", "]"],
    }
    paths = write(tmp_path, files)
    with temporary_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_json(spark, paths, file_column="path")
    actual_df = df.selectExpr("n", "s", "size(o)")
    assert to_multiset(actual_df) == to_multiset(
        (record["n"], record["s"], len(record["o"])) for record in records
    )
    assert df.where("n = 35").first().path.endswith("/object")


def test_read_json_rejects_truncated_array(spark, tmp_path):
    paths = write(tmp_path, {"cut.json": ["[", '{"a": 1},', '{"a":']})
    with pytest.raises(SparkRuntimeException, match="cut.json ends in the middle"):
        read_json(spark, paths)


def test_read_csv_preserves_header_names_and_skips_malformed_rows(spark, tmp_path):
    lines = ["the id,note", '1,"a, ""b"""', "2", "3,x,y", "", "4, padded ", "5,"]
    df = read_csv(spark, write(tmp_path, {"a.csv": lines}))
    assert df.columns == ["the id", "note"]
    assert rows(df) == [("1", 'a, "b"'), ("4", " padded "), ("5", None)]
    assert rows(df.select("the id")) == [("1",), ("4",), ("5",)]
    assert df.count() == 3


def test_read_csv_infers_string_when_last_value_is_non_numeric(spark, tmp_path):
    lines = ["id,count,price", *(f"{n},{n},{n}" for n in range(3000)), "pending,1,0.5"]
    df = read_csv(spark, write(tmp_path, {"a.csv": lines}), infer_types=True)
    assert df.dtypes == [("id", "string"), ("count", "bigint"), ("price", "double")]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    paths = write(tmp_path, {"a.csv": ["a,b", "1,2"], "swapped.csv": ["b,a", "2,1"]})
    with pytest.raises(Py4JJavaError, match="swapped.csv"):
        read_csv(spark, paths, "a int, b int").collect()
