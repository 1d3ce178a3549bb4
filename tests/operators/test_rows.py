import pytest

from nestmill.operators import filter_greater, label_rows, split_rows
from tests.support import rows, make_text_df

COUNTS = [
    "150",
    "15",
    "1500",
    " 150",
    "100",
    "200",
    "100.5",
    "1.5e2",
    "1,50",
    "many",
    "",
    None,
]


def test_filter_greater_is_strict_and_takes_parameters(spark):
    people_df = spark.createDataFrame(
        [(20, 170), (21, 160), (None, 190)], "age int, height int"
    )
    assert rows(filter_greater(people_df)) == [(21, 160)]
    assert rows(filter_greater(people_df, "height", 170)) == [(None, 190)]


@pytest.mark.parametrize(
    "bounds, inside",
    [
        ({">": "100", "<": "200"}, ["150", "15", "1500", "100.5"]),
        ({">": 100, "<": 200}, ["150", " 150", "100.5", "1.5e2"]),
        ({">=": 100, "<=": 200, "!=": 150}, ["100", "200", "100.5"]),
        ({"=": ""}, [""]),
        ({}, COUNTS),
    ],
)
def test_assigns_each_row_to_exactly_one_split(spark, bounds, inside):
    df = make_text_df(spark, COUNTS, "`data.n`")
    splits = split_rows(df, {"`data.n`": bounds}, "in", "out")
    assert [count for _, count in rows(splits["in"])] == inside
    assert [count for _, count in rows(splits["out"])] == [
        c for c in COUNTS if c not in inside
    ]
    labelled_df = label_rows(df, {"`data.n`": bounds}, "in", "out", into="half")
    assert [count for _, count, label in rows(labelled_df) if label == "in"] == inside


def test_comparisons_on_several_fields_must_all_hold(spark):
    df = spark.createDataFrame(
        [(1, (5,)), (1, None), (2, (5,))], "a int, s struct<b: int>"
    )
    splits = split_rows(df, {"a": {"=": 1}, "s.b": {">": 0}}, "in", "out")
    assert rows(splits["in"]) == [(1, (5,))]
    assert splits["out"].count() == 2


def test_rejects_unknown_comparison_operator(spark):
    with pytest.raises(ValueError, match="unknown comparison"):
        split_rows(spark.range(1), {"id": {"<>": 1}}, "in", "out")
