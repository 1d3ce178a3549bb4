import json
from collections import defaultdict

from hypothesis import given

from nestmill.operators import (
    describe_json,
    describe_json_sample,
    find_drift,
    flatten_json,
    json_members,
)
from tests.functions.test_json_values import INVALID_OBJECTS
from tests.support import JSON_RECORDS, to_multiset, get_json_type, rows, make_text_df


def iter_descendants(value, segments=()):
    if isinstance(value, (dict, list)):
        for segment, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield (*segments, segment), child
            yield from iter_descendants(child, (*segments, segment))


def test_flatten_preserves_numeric_literals(spark):
    expected_types = {
        "1.50": "double",
        "1E+3": "double",
        "-0": "long",
        "1" + "0" * 5000: "double",
    }
    leaves_df = flatten_json(
        make_text_df(spark, [f'{{"n": {number}}}' for number in expected_types]), "text"
    )
    assert {leaf.value: leaf.kind for leaf in leaves_df.collect()} == expected_types


def test_flatten_handles_deep_and_wide_json(spark):
    deep_json = '{"a":' * 1500 + "[]" + "}" * 1500
    leaves_df = flatten_json(make_text_df(spark, [deep_json]), "text")
    assert rows(leaves_df) == [(0, "/a" * 1500, 1500, "array", None)]
    wide_json = json.dumps({"a": list(range(50_000))})
    assert (
        flatten_json(make_text_df(spark, [wide_json]), "text").distinct().count()
        == 50_000
    )


def test_invalid_json_returns_no_rows(spark):
    invalid_df = make_text_df(spark, INVALID_OBJECTS)
    assert rows(flatten_json(invalid_df, "text")) == []
    assert rows(describe_json(invalid_df, "text")) == []


def test_unpaired_surrogate_does_not_fail_job(spark):
    df = make_text_df(spark, ['{"a": "x\\ud800", "b": "", "c": null, "\\udc00": 1}'])
    assert [leaf.value for leaf in flatten_json(df, "text").collect()] == [
        "x?",
        "",
        None,
        "1",
    ]
    assert describe_json(df, "text").count() == 4


@given(JSON_RECORDS)
def test_flatten_matches_recursive_reference(spark, records):
    def make_leaf_row(line_id, segments, value):
        pointer = "".join(
            "/" + str(s).replace("~", "~0").replace("/", "~1") for s in segments
        )
        json_type = get_json_type(value)
        text = None if json_type in ("null", "array", "object") else json.dumps(value)
        return (
            line_id,
            pointer,
            len(segments),
            json_type,
            value if json_type == "string" else text,
        )

    expected = [
        make_leaf_row(line_id, segments, value)
        for line_id, record in enumerate(records)
        for segments, value in iter_descendants(record)
        if not (isinstance(value, (dict, list)) and value)
    ]
    assert to_multiset(
        flatten_json(make_text_df(spark, map(json.dumps, records)), "text")
    ) == to_multiset(expected)


@given(JSON_RECORDS)
def test_describe_and_members_match_recursive_reference(spark, records):
    types_by_path = defaultdict(list)
    for record in records:
        for segments, value in iter_descendants(record):
            path = "".join(
                "/*" if isinstance(segment, int) else f"/{segment}"
                for segment in segments
            )
            types_by_path[path].append(get_json_type(value))
    expected = []
    for path, json_types in types_by_path.items():
        non_null_types = sorted(set(json_types) - {"null"})
        type_summary = ",".join(non_null_types) or "null"
        expected.append(
            (
                path,
                len(json_types),
                json_types.count("null"),
                type_summary,
                len(non_null_types) > 1,
            )
        )
    df = make_text_df(spark, map(json.dumps, records))
    assert to_multiset(describe_json(df, "text")) == to_multiset(expected)
    assert to_multiset(json_members(df, "text")) == to_multiset(
        (line_id, key, get_json_type(value))
        for line_id, record in enumerate(records)
        for key, value in record.items()
        if value is not None
    )


def test_full_sample_returns_exact_frequencies(spark):
    df = make_text_df(
        spark, ['{"a": 1, "b": null}', '{"a": "x"}', '{"a": 2}', "{}", "broken"]
    )
    assert to_multiset(describe_json_sample(df, "text", 1.0)) == to_multiset(
        [("a", "long", 4, 0.5), ("a", "string", 4, 0.25)]
    )


def test_find_drift_reports_type_mismatches_and_undeclared_keys(spark):
    df = make_text_df(
        spark, ['{"id": 1, "name": null}', '{"id": "1", "ID": 1, "new": null}']
    )
    assert to_multiset(
        find_drift(df, "text", {"id": "long", "name": "string"})
    ) == to_multiset([(1, "id", "string", "long"), (1, "ID", "long", None)])
