from pyspark.sql.functions import desc, spark_partition_id

from nestmill.operators import number_rows
from tests.support import temporary_spark_conf, fail_first_task_attempt, rows

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_sorts_and_numbers_rows_across_partitions(spark):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "CAST(hash(id) AS string) AS slot"
    )
    with temporary_spark_conf(spark, NO_COALESCE):
        numbered_df = number_rows(fail_first_task_attempt(df), ["slot"], "n")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert rows(numbered_df) == [
        (key, n) for n, (key,) in enumerate(sorted(rows(df)), start=1)
    ]


def test_duplicate_rows_span_partitions_with_stable_row_numbers(spark):
    df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 4001) AS key"
    )
    with temporary_spark_conf(spark, NO_COALESCE):
        numbered_df = number_rows(df, [desc("key")], "n")
    partition_sizes = [
        size for _, size in rows(numbered_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 2000
    assert [n for _, n in rows(numbered_df)] == list(range(1, 8001))
    assert rows(numbered_df.where("n IN (1, 8000)")) == [(7996, 1), (0, 8000)]


def test_empty_input_returns_no_rows(spark):
    assert rows(number_rows(spark.range(0), ["id"], "n")) == []
