import pytest

from nestmill.columns import (
    FieldView,
    quote_identifier,
    split_path,
    sanitize_column_names,
    unique_column_name,
)


@pytest.mark.parametrize(
    "path, steps",
    [
        ("a", ("a",)),
        ("provider id", ("provider id",)),
        ("a.b.c", ("a", "b", "c")),
        ("`a.b`.c", ("a.b", "c")),
        ("`.zip`", (".zip",)),
        (quote_identifier("tick`.tock"), ("tick`.tock",)),
    ],
)
def test_split_path(path, steps):
    assert split_path(path) == steps


@pytest.mark.parametrize("path", ["", "a..b", "a.", "`a", "`a`b"])
def test_split_path_rejects_malformed_paths(path):
    with pytest.raises(ValueError, match="malformed"):
        split_path(path)


def test_lookup_prefers_exact_names(spark):
    schema = "a struct<b: int, Ab: int, aB: int>, `a.b` string, Name string"
    view = FieldView(spark.createDataFrame([], schema))
    assert view.find("a.b").path == ("a.b",)
    assert view.find("`a`.b").path == ("a", "b")
    assert view.find("name").path == ("Name",)
    assert view.find("a.aB").path == ("a", "aB")
    with pytest.raises(KeyError, match="several"):
        view.find("a.ab")
    with pytest.raises(KeyError, match="no field"):
        view.find("Name.first")


def test_unique_and_sanitized_column_names(spark):
    df = spark.createDataFrame([], "Link int, link_ int, `a.b c` int")
    assert unique_column_name(df, "link") == "link__"
    assert sanitize_column_names(df).columns == ["Link", "link_", "a_b_c"]


def test_lookup_prefers_struct_over_table_alias_with_same_name(spark):
    df = spark.sql("SELECT 1 AS id, named_struct('id', 2) AS provider").alias(
        "provider"
    )
    view = FieldView(df)
    assert view.frame.select(view.find("provider.id").value).first()[0] == 2
