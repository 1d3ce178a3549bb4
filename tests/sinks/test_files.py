import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from nestmill.sinks import (
    read_back,
    read_tables,
    replace_partitions,
    spigot,
    with_row_numbers,
    write_compacted,
    write_files,
    write_single_file,
    write_tables,
)
from nestmill.sources import read_csv
from tests.support import (
    to_multiset,
    temporary_spark_conf,
    list_data_files,
    fail_first_task_attempt,
)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_round_trip_preserves_values(spark, folder, file_format):
    timestamp = datetime(2025, 3, 4, 5, 6, 7, 891011)
    records = [(' a,"b"\n\\ é', timestamp, 2**63 - 1), ("", None, 0), (None, None, 1)]
    df = spark.createDataFrame(records, "`the.text` string, at timestamp_ntz, n bigint")
    assert to_multiset(write_files(df, folder, file_format)) == to_multiset(records)


def test_existing_directory_is_not_overwritten(spark, folder):
    write_files(spark.range(3), folder)
    with pytest.raises(AnalysisException, match="already exists"):
        write_files(spark.range(1), folder)
    assert write_files(spark.range(2), folder, append=True).count() == 5


def test_task_retries_do_not_duplicate_rows(spark, folder):
    assert to_multiset(
        write_files(fail_first_task_attempt(spark.range(100)), folder)
    ) == to_multiset(spark.range(100))


@pytest.mark.parametrize("size", [0, 1000])
def test_write_single_file_produces_exactly_one_file(spark, folder, size):
    with temporary_spark_conf(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        assert write_single_file(spark.range(size), folder).count() == size
    assert len(list_data_files(folder)) == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, folder):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 1000 = 0, '007', 'x') name"
    )
    with temporary_spark_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64kb"}
    ):
        written_df = write_files(df, folder, partition_by="name")
    assert to_multiset(written_df.select("name")) == {("007",): 60, ("x",): 59_940}
    assert len(list_data_files(f"{folder}/name=007")) < 8
    assert len(list_data_files(f"{folder}/name=x")) > 2


@pytest.mark.parametrize("value", ["__HIVE_DEFAULT_PARTITION__", "x._COPYING_"])
def test_rejects_partition_values_that_cannot_round_trip(spark, folder, value):
    df = spark.range(1).selectExpr("id", f"'{value}' AS name")
    with pytest.raises(SparkRuntimeException, match="no folder can be named"):
        write_files(df, folder, partition_by="name")


def test_void_columns_are_written_to_csv_as_empty(spark, folder):
    assert to_multiset(
        write_files(spark.sql("SELECT 1 AS n, NULL AS v"), folder, "csv")
    ) == {(1, None): 1}


def test_replace_partitions_preserves_other_partitions(spark, folder):
    existing_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None)], "n int, name string"
    )
    write_files(existing_df, folder, partition_by="name")
    untouched_files = list_data_files(f"{folder}/name=b")
    new_records = [(4, "a"), (5, "c"), (6, None)]
    replace_partitions(
        spark.createDataFrame(new_records, existing_df.schema), folder, "name"
    )
    assert to_multiset(
        read_back(spark, folder, "parquet", existing_df.schema)
    ) == to_multiset([(2, "b"), *new_records])
    assert list_data_files(f"{folder}/name=b") == untouched_files


def test_replace_partitions_clears_included_partitions_without_new_rows(spark, folder):
    existing_df = spark.createDataFrame(
        [(1, "a/b"), (2, "c"), (3, None)], "n int, name string"
    )
    write_files(existing_df, folder, partition_by="name")
    partitions_df = spark.createDataFrame(
        [("a/b",), ("",), ("never there",)], "name string"
    )
    replace_partitions(existing_df.limit(0), folder, "name", including=partitions_df)
    assert to_multiset(
        read_back(spark, folder, "parquet", existing_df.schema)
    ) == to_multiset([(2, "c")])
    assert len(list_data_files(f"{folder}/_replaced")) == 2


def test_compaction_is_idempotent_and_limits_file_count_and_size(spark, folder):
    day_expr = "CASE WHEN id < 5 THEN 'quiet' WHEN id >= 20 THEN 'busy' END AS day"
    df = spark.range(1_000, numPartitions=1).selectExpr("'same' AS item", day_expr)
    for _ in range(2):
        written_df = write_compacted(
            fail_first_task_attempt(df), folder, "day", rows_per_file=100
        )
        assert to_multiset(written_df) == to_multiset(df)
    assert max(to_multiset(written_df.select("_metadata.file_path")).values()) <= 100
    assert len(list_data_files(f"{folder}/day=quiet")) == 1
    large_partition_files = list_data_files(f"{folder}/day=busy")
    assert 10 <= len(large_partition_files) < 20
    assert len({file.name.split("-")[1] for file in large_partition_files}) > 3


def test_row_numbers_are_unique_across_tasks_and_files(spark, folder):
    with temporary_spark_conf(spark, {"spark.sql.files.maxRecordsPerFile": "70"}):
        numbered_df = with_row_numbers(
            write_files(spark.range(600, numPartitions=3), folder), "n"
        )
        assert len(to_multiset(numbered_df.select("n"))) == 600


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, folder):
    values = [
        "x\ny",
        "x\r\ny",
        "\r",
        "\n",
        '"',
        '""',
        "\\",
        'a\\"',
        " a ",
        "",
        None,
        "null",
        "#",
    ]
    records = [(first, second) for first in values for second in values]
    write_files(spark.createDataFrame(records, "a string, b string"), folder, "csv")
    assert to_multiset(read_csv(spark, folder, multi_line=True)) == to_multiset(records)


def test_round_trip_preserves_path_unsafe_table_names(spark, folder):
    names = ["root", "root_a/b.val", "_hidden", ".dot", "root_*[x]=é"]
    write_tables({name: spark.range(size) for size, name in enumerate(names)}, folder)
    row_counts = {name: df.count() for name, df in read_tables(spark, folder).items()}
    assert row_counts == {name: size for size, name in enumerate(names)}


@pytest.mark.parametrize(("k", "expected"), [(0, 0), (2, 2), (9, 5)])
def test_spigot_writes_complete_records_and_returns_input(
    spark, folder, k, expected, monkeypatch
):
    df = spark.range(5).selectExpr("id", "array(id) AS `a.b`")
    monkeypatch.setattr(type(df), "collect", None)
    assert spigot(df, folder, k) is df
    lines = [
        line
        for file in list_data_files(folder)
        for line in file.read_text().splitlines()
    ]
    assert len(set(lines)) == len(lines) == expected
    assert all(record["a.b"] == [record["id"]] for record in map(json.loads, lines))
