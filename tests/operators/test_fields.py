import pytest

from nestmill.operators import (
    drop_fields,
    rename_field,
    select_fields,
    split_fields,
    stack_tables,
    unnest,
)
from tests.support import rows


@pytest.fixture(scope="module")
def albums(spark):
    return spark.createDataFrame(
        [
            (1, ("T", ("L", "XA")), [("c",)], "dotted"),
            (2, (None, (None, "XB")), [], None),
            (3, ("U", None), None, None),
            (4, None, None, None),
        ],
        "id int, album struct<title: string, label: struct<name: string, country: string>>, "
        "credits array<struct<name: string>>, `cat.no` string",
    )


def test_select_keeps_nested_fields_inside_their_structs(albums):
    selected_df = select_fields(albums, ["album.label.name", "id"])
    assert rows(selected_df) == [
        (1, (("L",),)),
        (2, ((None,),)),
        (3, (None,)),
        (4, None),
    ]


def test_accepts_single_path_as_string(albums):
    assert select_fields(albums, "`cat.no`").columns == ["cat.no"]
    assert drop_fields(albums, "`cat.no`").columns == ["id", "album", "credits"]


def test_drop_removes_structs_left_empty(albums):
    pruned_df = drop_fields(
        albums, ["album.label.name", "album.label.country", "credits", "cat.no"]
    )
    assert (
        pruned_df.schema.simpleString() == "struct<id:int,album:struct<title:string>>"
    )
    assert rows(pruned_df) == [(1, ("T",)), (2, (None,)), (3, ("U",)), (4, None)]


@pytest.mark.parametrize("new_name", ["name", "album.name"])
def test_rename_preserves_field_order_and_values(albums, new_name):
    renamed_df = rename_field(albums, "album.title", new_name)
    assert renamed_df.schema["album"].dataType.names == ["name", "label"]
    assert rows(renamed_df) == rows(albums)


def test_rename_to_dotted_name_requires_backticks(albums):
    assert rename_field(albums, "id", "`track.id`").columns[0] == "track.id"
    with pytest.raises(ValueError, match="backquote"):
        rename_field(albums, "id", "track.id")


def test_rejects_unknown_fields_and_name_collisions(albums):
    with pytest.raises(KeyError, match="titel"):
        drop_fields(albums, "album.titel")
    with pytest.raises(ValueError, match="exists already"):
        rename_field(albums, "album.title", "label")
    with pytest.raises(ValueError, match="both tables"):
        split_fields(albums, "id", "a", "a")


def test_split_returns_two_named_tables_with_all_rows(albums):
    tables = split_fields(albums, ["id", "`cat.no`"], "keys", "rest")
    assert {name: df.columns for name, df in tables.items()} == {
        "keys": ["id", "cat.no"],
        "rest": ["album", "credits"],
    }
    stacked_rows = stack_tables(tables, "half").collect()
    assert [row.half for row in stacked_rows] == ["keys"] * 4 + ["rest"] * 4
    with pytest.raises(KeyError, match=r"among \['keys', 'rest'\]"):
        tables["other"]


def test_unnest_flattens_structs_but_not_arrays(albums):
    flat_df = unnest(albums)
    album_columns = ["album.title", "album.label.name", "album.label.country"]
    assert flat_df.columns[1:5] == [*album_columns, "credits"]
    assert rows(flat_df)[0] == (1, "T", "L", "XA", [("c",)], "dotted")
    assert rows(flat_df)[3] == (4, None, None, None, None, None)


def test_field_names_are_case_sensitive(spark):
    flat_df = unnest(spark.createDataFrame([((1, 2),)], "s struct<k: int, K: int>"))
    assert flat_df.columns == ["s.k", "s.K"]
    assert rows(drop_fields(flat_df, "s.k")) == [(2,)]


def test_unnest_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="a.b"):
        unnest(spark.createDataFrame([], "a struct<b: int>, `a.b` int"))
