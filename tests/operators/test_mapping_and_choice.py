import pytest

from nestmill.operators import (
    apply_mapping,
    count_unresolved,
    drop_unresolved,
    json_to_table,
    resolve_choice,
)
from tests.support import rows, make_text_df


@pytest.fixture(scope="module")
def providers(spark):
    return spark.createDataFrame(
        [
            (" 7 ", ("X", "010")),
            ("pending", None),
            (None, (None, "n/a")),
            ("", ("Y", None)),
        ],
        "`provider id` string, place struct<city: string, zip: string>",
    )


def test_mapping_moves_renames_and_casts_fields(providers):
    mapped_df = apply_mapping(
        providers,
        [
            ("provider id", "String", "provider.id", "Long"),
            ("place.city", "string", "`flat.city`", "STRING"),
            ("place.zip", "string", "provider.address.zip", "int"),
        ],
    )
    assert mapped_df.dtypes == [
        ("provider", "struct<id:bigint,address:struct<zip:int>>"),
        ("flat.city", "string"),
    ]
    assert rows(mapped_df)[:2] == [((7, (10,)), "X"), ((None, (None,)), None)]


def test_source_type_mismatch_casts_with_warning(providers):
    with pytest.warns(UserWarning, match="declared as bigint but holds string"):
        mapped_df = apply_mapping(providers, [("provider id", "long", "id", "long")])
    assert rows(mapped_df) == [(7,), (None,), (None,), (None,)]


@pytest.mark.parametrize("targets", [("a", "a"), ("a", "a.b"), ("a.b", "a")])
def test_rejects_conflicting_targets(providers, targets):
    with pytest.raises(ValueError, match="more than one"):
        apply_mapping(
            providers, [("place.city", "string", name, "string") for name in targets]
        )


def test_resolve_choice_nulls_failed_casts_without_dropping_rows(providers):
    resolved_df = resolve_choice(
        providers, [("provider id", "cast:long"), ("place.zip", "cast:Int")]
    )
    assert rows(resolved_df)[:3] == [(7, ("X", 10)), (None, None), (None, (None, None))]
    assert rows(drop_unresolved(resolved_df, "provider id")) == [(7, ("X", 10))]


def test_unresolved_rows_are_counted_by_cause(providers):
    assert rows(count_unresolved(providers, "provider id", "long")) == [(4, 1, 1, 2)]


def test_inferred_variant_casts_to_long_or_string(spark):
    lines_df = make_text_df(
        spark,
        ['{"id": 1}', '{"id": "2"}', '{"id": "x"}', '{"id": 2.5}', '{"id": null}'],
    )
    variant_df = json_to_table(lines_df.drop("line_id"), "text")
    assert variant_df.dtypes == [("id", "variant")]

    def resolve_ids(action):
        return [
            row.id for row in resolve_choice(variant_df, [("id", action)]).collect()
        ]

    assert resolve_ids("cast:long") == [1, 2, None, None, None]
    assert resolve_ids("cast:String") == ["1", "2", "x", "2.5", None]


@pytest.mark.parametrize("action", ["long", "cast:", "project:long"])
def test_rejects_unknown_actions(providers, action):
    with pytest.raises(ValueError, match="unknown action"):
        resolve_choice(providers, [("provider id", action)])
