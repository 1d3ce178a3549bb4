import pytest

from nestmill.operators import (
    count_differences,
    frequent_values,
    group_quantiles,
    latest_rows,
    most_frequent_rows,
    profile_columns,
    union_widening,
)
from tests.support import to_multiset, rows


def test_differences_ignore_order_and_count_duplicates(spark):
    left = spark.createDataFrame(
        [(1, None), (1, None), (2, "b"), (None, None)], "k int, v string"
    )
    right = spark.createDataFrame(
        [(None, None), ("c", 3), ("b", 2), (None, 1)], "v string, k int"
    )
    assert to_multiset(count_differences(left, right, "l", "r")) == to_multiset(
        [(1, None, 2, 1), (3, "c", 0, 1)]
    )
    assert rows(count_differences(left, left.orderBy("v"), "l", "r")) == []


def test_latest_rows_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("old", 1, 1), (None, 1, 2), ("undated", 1, None), ("a", 2, 5), ("b", 2, 5)],
        "v string, k int, at int",
    )
    assert to_multiset(latest_rows(df, "k", ["at"])) == to_multiset(
        [(None, 1, 2), ("b", 2, 5)]
    )


def test_most_frequent_rows_returns_mode_and_breaks_ties_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, "z"), (1, "z"), (1, "a"), (2, None), (2, "b"), (2, "c"), (3, None)],
        "k int, v string",
    )
    expected = [(1, "z", 2, 3), (2, "b", 3, 3), (3, None, 1, 1)]
    assert to_multiset(most_frequent_rows(df, "k")) == to_multiset(expected)


def test_union_widens_types_and_matches_names_case_sensitively(spark):
    first_df = spark.createDataFrame([(1, 1, True)], "n bigint, a bigint, t boolean")
    second_df = spark.createDataFrame([(2, 2.5, "x")], "A bigint, n double, t string")
    assert union_widening([first_df, second_df]).dtypes[0] == ("n", "string")
    union_df = union_widening([first_df, second_df], small_integers=["n"])
    assert union_df.dtypes == [
        ("n", "double"),
        ("a", "bigint"),
        ("t", "string"),
        ("A", "bigint"),
    ]
    assert rows(union_df) == [(1.0, 1, "true", None), (2.5, None, "x", 2)]


@pytest.fixture(scope="module")
def long_tail(spark):
    """Return 400,000 rows whose key cardinality far exceeds the capacity of every sketch."""
    key_expr = """CASE WHEN id % 1000 < 330 THEN 'third' WHEN id % 1000 < 340 THEN 'percent'
        WHEN id % 1000 < 344 THEN 'too rare' ELSE CAST(id AS string) END AS key"""
    return spark.range(400_000, numPartitions=12).selectExpr("id", key_expr)


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(long_tail):
    counts = dict(rows(frequent_values(long_tail, "key")))
    assert counts == pytest.approx({"third": 132_000, "percent": 4000}, abs=800)


def test_profile_estimates_distinct_count_of_high_cardinality_column(long_tail):
    (profile,) = rows(profile_columns(long_tail, "key"))
    assert profile == ("key", 400_000, 0, 8, pytest.approx(262_403, rel=0.03))


def test_quantiles_merge_across_partitions(long_tail):
    parity_df = long_tail.selectExpr("id % 2 AS half", "id")
    quantiles_df = group_quantiles(parity_df, "half", "id", {"m": 0.5, "h": 0.99})
    for _, count, median, p99 in rows(quantiles_df):
        assert count == 200_000
        assert (median, p99) == pytest.approx((200_000, 396_000), abs=402)
