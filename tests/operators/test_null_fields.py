from nestmill.operators import count_values, drop_null_fields
from tests.support import rows


def test_keeps_column_populated_only_in_last_row(spark):
    df = spark.range(5000, numPartitions=4).selectExpr(
        "id",
        "if(id = 4999, '', NULL) AS rare",
        "CAST(NULL AS string) AS never",
        "NULL AS void",
    )
    assert ("never", 5000, 0) in rows(count_values(df))
    pruned_df = drop_null_fields(df)
    assert rows(count_values(pruned_df)) == [("id", 5000, 5000), ("rare", 5000, 1)]
    assert pruned_df.columns == ["id", "rare"]
    assert drop_null_fields(df, scan=False).columns == ["id", "rare", "never"]


def test_drops_nested_null_fields_and_preserves_null_structs(spark):
    df = spark.createDataFrame(
        [(("x", None, (None,)), []), ((None, None, None), [None]), (None, None)],
        "s struct<kept: string, gone: int, hollow: struct<gone: int>>, items array<int>",
    )
    pruned_df = drop_null_fields(df)
    assert (
        pruned_df.schema.simpleString()
        == "struct<s:struct<kept:string>,items:array<int>>"
    )
    assert rows(pruned_df) == [(("x",), []), ((None,), [None]), (None, None)]


def test_empty_table_keeps_its_columns(spark):
    assert drop_null_fields(spark.createDataFrame([], "a int, b string")).columns == [
        "a",
        "b",
    ]


def test_dropping_all_columns_preserves_row_count(spark):
    pruned_df = drop_null_fields(spark.createDataFrame([(None,), (None,)], "a int"))
    assert (pruned_df.columns, pruned_df.count()) == ([], 2)
    assert rows(count_values(pruned_df)) == []
