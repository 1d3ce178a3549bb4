"""Verify that each stream matches its batch result after incremental input and a restart."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nestmill.columns import sanitize_column_names
from nestmill.jobs import load_new_orders
from nestmill.operators import distinct_rows
from nestmill.queries import customers_sql, hospitals_sql, inventory_sql, orders_sql
from nestmill.queries.inputs import load
from nestmill.streaming import Flow, hospitals, inventory, orders
from tests.support import assert_matches_sql, to_multiset, list_data_files, run_sql


class LandingZone:
    """Writes a table as three interleaved batches to simulate late and duplicate records."""

    def __init__(self, data_dir: str, table: str, folder: Path) -> None:
        self.rows = pq.read_table(f"{data_dir}/{table}.parquet")
        self.folder = folder / "landing"
        self.folder.mkdir()

    def deliver(self, batch_index: int) -> None:
        batch = self.rows.take(list(range(batch_index, len(self.rows), 3)))
        pq.write_table(batch, self.folder / f"{batch_index}.parquet")


class CsvLandingZone(LandingZone):
    def deliver(self, batch_index: int) -> None:
        header, *lines = self.rows.sort_by("line_id")["line"].to_pylist()
        records = [line for line in lines if line != header][batch_index::3]
        (self.folder / f"{batch_index}.csv").write_text("\n".join([header, *records]))


def copy_checkpoint_without_last_commit(checkpoint: Path) -> Path:
    """Copy a checkpoint so that its last batch appears written but not yet committed."""

    def get_last_commit_files(directory, names):
        batch_ids = [
            int(name)
            for name in names
            if name.isdigit() and Path(directory).name == "commits"
        ]
        return [str(max(batch_ids)), f".{max(batch_ids)}.crc"] if batch_ids else []

    return shutil.copytree(
        checkpoint, checkpoint.with_name("stopped"), ignore=get_last_commit_files
    )


def run_stream_with_restart(spark, stream, landing: LandingZone):
    """Run a stream over three batches, restarting before the third with the second uncommitted."""
    output, checkpoint = (
        landing.folder.with_name(name) for name in ("output", "checkpoint")
    )
    for batch_index in range(3):
        landing.deliver(batch_index)
        active_checkpoint = (
            copy_checkpoint_without_last_commit(checkpoint)
            if batch_index == 2
            else checkpoint
        )
        result_df = stream(
            Flow(spark, str(landing.folder), str(output), str(active_checkpoint))
        )
    return result_df


def assert_stream_result_matches_sql(result_df, data_dir, sql):
    column_names = run_sql(data_dir, f"FROM ({sql}) LIMIT 0").column_names
    assert_matches_sql(
        sanitize_column_names(result_df).select(column_names), data_dir, sql
    )


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        (orders.essential_orders, "order_feed", orders_sql.ESSENTIAL_ORDERS),
        (
            orders.stream_deduplicated_orders,
            "order_feed",
            orders_sql.DEDUPLICATED_ORDERS,
        ),
        (orders.stream_hourly_counts, "order_feed", orders_sql.HOURLY_COUNTS),
        (inventory.route_reports, "warehouse_inventory", inventory_sql.TEXT_ROW_SPLIT),
        (
            inventory.upsert_current_stock,
            "warehouse_inventory",
            inventory_sql.CURRENT_STOCK,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, sample_dir, tmp_path, stream, table, sql
):
    result_df = run_stream_with_restart(
        spark, stream, LandingZone(sample_dir, table, tmp_path)
    )
    assert_stream_result_matches_sql(result_df, sample_dir, sql)


def test_orders_are_enriched_exactly_once_across_restarts(spark, sample_dir, tmp_path):
    customers_df = load(spark, sample_dir, "zip_customers")
    landing = LandingZone(sample_dir, "order_feed", tmp_path)
    result_df = run_stream_with_restart(
        spark, lambda flow: orders.stream_enriched_orders(flow, customers_df), landing
    )
    assert_stream_result_matches_sql(
        result_df, sample_dir, customers_sql.ENRICHED_ORDERS
    )


def test_csv_charges_are_nested_exactly_once_across_restarts(
    spark, sample_dir, tmp_path
):
    landing = CsvLandingZone(sample_dir, "charge_csv_lines", tmp_path)
    result_df = run_stream_with_restart(spark, hospitals.stream_nested_charges, landing)
    assert_stream_result_matches_sql(
        result_df, sample_dir, hospitals_sql.NESTED_DELIVERY
    )


def test_incremental_load_resumes_and_is_noop_without_new_files(
    spark, sample_dir, tmp_path
):
    def run_incremental_load(flow):
        return load_new_orders.run(spark, flow.source, flow.output, flow.checkpoint)

    loaded_df = run_stream_with_restart(
        spark, run_incremental_load, LandingZone(sample_dir, "order_feed", tmp_path)
    )
    assert_stream_result_matches_sql(loaded_df, sample_dir, orders_sql.LANDED_ORDERS)
    assert sorted(to_multiset(loaded_df.select("run_no"))) == [(1,), (2,), (3,)]
    files_before = list_data_files(tmp_path / "output")
    run_incremental_load(
        Flow(
            spark, *(str(tmp_path / name) for name in ("landing", "output", "stopped"))
        )
    )
    assert list_data_files(tmp_path / "output") == files_before


def test_skewed_input_is_deduplicated_across_micro_batches(spark, tmp_path):
    source, output, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    skewed_df = spark.range(60_000, numPartitions=3).selectExpr(
        "if(id % 20000 = 0, id, NULL) AS n"
    )
    skewed_df.write.parquet(source)
    flow = Flow(spark, source, output, checkpoint, files_per_batch=2)
    result_df = flow.append(distinct_rows(flow.read(skewed_df.schema)))
    assert to_multiset(result_df) == to_multiset([(None,), (0,), (20_000,), (40_000,)])
    assert sorted(
        entry.name for entry in Path(checkpoint, "commits").glob("[0-9]")
    ) == ["0", "1"]
