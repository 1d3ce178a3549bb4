import pytest
from pyspark.sql.functions import col, least, lit, when

from nestmill.operators import join_skewed, repeat_rows, skew
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    temporary_spark_conf,
    get_largest_partition_fraction,
    get_physical_plan,
)

ROW_COUNT = 90_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the join keys are 7 and a third are null."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(ROW_COUNT, numPartitions=16).select(key.alias("key"), "id")


@pytest.fixture
def partners(spark):
    """Return the right side of the join, with two rows for each key below ROW_COUNT / 2."""
    return spark.range(ROW_COUNT).selectExpr("id div 2 AS key", "id AS `partner.id`")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_preserves_rows(spark, facts, partners, how):
    with temporary_spark_conf(spark, NO_BROADCAST):
        unsalted_df = facts.join(partners, "key", how)
        salted_df = join_skewed(facts, partners, "key", keep_unmatched=how == "left")
        assert salted_df.columns == unsalted_df.columns
        assert (
            salted_df.exceptAll(unsalted_df)
            .union(unsalted_df.exceptAll(salted_df))
            .isEmpty()
        )
        assert (
            get_largest_partition_fraction(salted_df)
            < get_largest_partition_fraction(unsalted_df) / 2
        )


def test_hot_key_in_single_partition_is_distributed_across_tasks(spark, partners):
    skewed_df = spark.range(30_000, numPartitions=1).select(
        least("id", lit(7)).alias("key")
    )
    with temporary_spark_conf(spark, NO_BROADCAST):
        assert (
            get_largest_partition_fraction(join_skewed(skewed_df, partners, "key"))
            < 0.3
        )


def test_salts_are_deterministic_when_retry_reorders_rows(spark):
    def get_salted_rows(records):
        df = spark.createDataFrame(records, "a int, b int, m map<string,int>").coalesce(
            1
        )
        return to_multiset(skew.add_salt(df, lit(5), "lane"))

    records = [(n % 3 or None, n % 4 or None, {"k": n % 2}) for n in range(200)]
    assert get_salted_rows(records) == get_salted_rows(records[::-1])


def test_repeat_rows_distributes_copies_across_tasks(spark):
    counts_df = spark.createDataFrame(
        [("hot", 10_001), ("cold", 1), ("none", 0)], ["key", "n"]
    )
    repeated_df = repeat_rows(counts_df.coalesce(1), "n", lit(500))
    assert to_multiset(repeated_df) == {("hot",): 10_001, ("cold",): 1}
    assert get_largest_partition_fraction(repeated_df) < 0.2


def test_join_respects_broadcast_threshold(spark, facts, partners):
    assert "hashpartitioning" not in get_physical_plan(
        join_skewed(facts, partners, "key")
    )
    with temporary_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert "SortMergeJoin" in get_physical_plan(join_skewed(facts, partners, "key"))


def test_small_left_side_prefilters_right_with_broadcast_semi_join(spark, partners):
    small_df = spark.range(-1, 2).toDF("key")
    with temporary_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        joined_df = join_skewed(small_df, partners, "key", keep_unmatched=True)
        assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(
            [(-1, None), (0, 0), (0, 1), (1, 2), (1, 3)]
        )
