import pytest

from nestmill.jobs import append_json_deliveries
from nestmill.sinks import KeyedTable, LinkedStore
from nestmill.storage import CommitLog
from tests.support import (
    to_multiset,
    list_data_files,
    get_physical_plan,
    rows,
    make_text_df,
)

SCHEMA = "key bigint, version bigint, note string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, "key", ["version"])


def merge(table, *records):
    table.merge(table.spark.createDataFrame(records, SCHEMA))


def test_merge_is_order_independent_and_idempotent(table):
    newer_batch = [(1, 2, None), (2, 1, "new")]
    older_batch = [(1, 1, "old"), (30, None, "only")]
    for batch in (newer_batch, older_batch, [], newer_batch):
        merge(table, *batch)
    assert to_multiset(table.read()) == to_multiset([*newer_batch, (30, None, "only")])


def test_small_merge_into_large_table_writes_only_upserted_rows(spark, table):
    table.merge(
        spark.range(100_000).selectExpr("id AS key", "1L AS version", "'old' AS note")
    )
    existing_files = set(list_data_files(table.path))
    merge(table, *[(key, 2, "new") for key in range(0, 100_000, 10_000)])
    new_files = [
        str(file) for file in set(list_data_files(table.path)) - existing_files
    ]
    assert spark.read.parquet(*new_files).count() == 10
    assert table.superseded_folders() == []
    assert to_multiset(table.read().groupBy("note").count()) == to_multiset(
        [("old", 99_990), ("new", 10)]
    )


def test_repeated_merges_trigger_compaction(table):
    for key in range(11):
        merge(table, (key, 1, "once"), (-1, key, "often"))
    expected = to_multiset(
        [*((key, 1, "once") for key in range(11)), (-1, 10, "often")]
    )
    assert len(table.read().inputFiles()) <= 3
    assert to_multiset(table.read()) == expected
    table.compact()
    assert "Exchange" not in get_physical_plan(table.read())
    assert to_multiset(table.read()) == expected
    (compacted_file,) = table.read().inputFiles()
    assert not any(folder in compacted_file for folder in table.superseded_folders())


def test_interrupted_merge_preserves_previous_table_state(table, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    merge(table, (1, 1, "old"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "append", interrupt_commit)
        merge(table, (1, 2, "new"))
    assert rows(table.read()) == [(1, 1, "old")]
    merge(table, (1, 2, "new"))
    assert rows(table.read()) == [(1, 2, "new")]


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.append(1, {"by": "first"})
    with pytest.raises(RuntimeError, match="another writer"):
        log.append(1, {"by": "second"})
    assert log.latest() == (1, {"by": "first"})


def test_commit_log_returns_latest_entry_for_any_length(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() == (0, {})
    for version in range(1, 10):
        log.append(version, {"n": version})
        assert log.latest() == (version, {"n": version})


def test_linked_table_schemas_evolve_across_deliveries(spark, tmp_path):
    store = LinkedStore(spark, str(tmp_path))
    deliveries = [
        ("monday", '{"n": 1, "note": null, "tags": ["a"]}'),
        ("tuesday", '{"n": 2.5, "N": true, "tags": ["b"], "parts": [{"size": 3}]}'),
        ("tuesday", '{"n": "sent again"}'),
        ("friday", '{"n": "many", "note": 7}'),
    ]
    for name, line in deliveries:
        append_json_deliveries.run({name: make_text_df(spark, [line])}, "text", store)

    tables = store.read()
    assert store.deliveries() == ["monday", "tuesday", "friday"]
    assert list(tables) == ["root", "root_tags", "root_parts"]
    root_df = tables["root"].toDF("_delivery", "n", "note", "id", "capital", "parts")
    joined_df = root_df.join(tables["root_tags"], ["_delivery", "id"], "left")
    assert to_multiset(
        joined_df.select("n", "note", "capital", "`tags.val`")
    ) == to_multiset(
        [("1", None, None, "a"), ("2.5", None, True, "b"), ("many", 7, None, None)]
    )
    history = {row.column_name: row[2:] for row in store.describe().collect()}
    assert history["n"] == ("monday", "bigint > double > string", "string", 3, 3)
    assert history["note"] == ("monday", "void > bigint", "bigint", 3, 1)
    assert history["parts.val.size"] == ("tuesday", "bigint", "bigint", 1, 1)


def test_log_entries_do_not_repeat_deliveries_or_schemas(spark, tmp_path):
    for name in "abc":
        LinkedStore(spark, str(tmp_path)).append(name, {"root": spark.range(1)})
    first_size, second_size, third_size = (
        f.stat().st_size for f in sorted(tmp_path.glob("commits/*.json"))
    )
    assert first_size > second_size == third_size
    assert LinkedStore(spark, str(tmp_path)).read()["root"].count() == 3


def test_large_integers_are_not_widened_to_doubles(spark, tmp_path):
    store = LinkedStore(spark, str(tmp_path))
    for name, literal in [("ids", "9007199254740993L"), ("fractions", "0.5D")]:
        store.append(name, {"root": spark.sql(f"SELECT {literal} AS n")})
    assert to_multiset(store.read()["root"].select("n")) == to_multiset(
        [("9007199254740993",), ("0.5",)]
    )
    assert store.column_history().first().type_history == "bigint > string"
