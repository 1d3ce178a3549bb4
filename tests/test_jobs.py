"""End-to-end tests that run each job through its CLI and verify its output."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pyspark
import pytest

import nestmill
from nestmill.columns import sanitize_column_names
from nestmill.jobs import (
    append_json_deliveries,
    compact_orders,
    customer_addresses,
    estimate_payments,
    export_inventory,
    list_tracks,
    load_new_orders,
    merge_orders,
    nest_charge_files,
    nest_charges,
    next_day_air,
    run_stream,
    validate_orders,
)
from nestmill.queries import customers_sql, hospitals_sql, orders_sql
from nestmill.queries.inputs import table_path
from nestmill.queries.track_files_sql import UNIONED_TRACKS
from nestmill.sinks import LinkedStore, read_tables
from tests.awkward_tables import (
    CHARGE_FILES,
    ORDER_FEED,
    TRACK_FILES,
    WAREHOUSE_INVENTORY,
)
from tests.support import assert_matches_sql, to_multiset, list_data_files


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def feed(awkward_dir) -> str:
    return table_path(awkward_dir, "order_feed")


def build_table_options(data_dir, *names):
    return [f"--table={name}={table_path(data_dir, name)}" for name in names]


def write_files(directory, files):
    paths = [directory / f"file{index}" for index in range(len(files))]
    for path, lines in zip(paths, files.values()):
        path.write_text("\n".join(lines))
    return list(map(str, paths))


def read_json_records(directory):
    return [
        json.loads(line) for file in list_data_files(directory) for line in file.open()
    ]


def test_job_runs_with_spark_submit(spark, awkward_dir, feed, output, tmp_path):
    spark_submit = Path(pyspark.__file__).parent / "bin" / "spark-submit"
    options = ["--master", "local[2]", "--conf", "spark.ui.enabled=false"]
    source_root = str(Path(nestmill.__file__).parent.parent)
    subprocess.run(
        [
            spark_submit,
            *options,
            next_day_air.__file__,
            "--feed",
            feed,
            "--output",
            output,
        ],
        env={**os.environ, "PYTHONPATH": source_root, "PYSPARK_PYTHON": sys.executable},
        cwd=tmp_path,
        check=True,
        timeout=300,
    )
    assert_matches_sql(
        spark.read.parquet(output), awkward_dir, orders_sql.FLAGGED_ORDERS
    )


def test_customer_addresses_writes_addresses_and_linked_tables(
    spark, awkward_dir, feed, output
):
    customers_path = table_path(awkward_dir, "zip_customers")
    customer_addresses.main(
        ["--feed", feed, "--directory", customers_path, "--output", output]
    )
    tables = read_tables(spark, output)
    assert list(tables) == ["addresses", "root", "root_customers", "root_none"]
    assert {"Route", "route_"} <= set(tables["root"].columns)
    assert_matches_sql(
        tables["addresses"], awkward_dir, customers_sql.ADDRESSES_IN_ESSENTIAL_ZIPS
    )


def test_linked_tables_include_sparse_customer_fields(spark, sample_dir):
    paths = [table_path(sample_dir, name) for name in ("order_feed", "zip_customers")]
    assert (
        "customers.val.floor"
        in customer_addresses.run(spark, *paths)["root_customers"].columns
    )


def test_export_inventory_writes_sample_and_splits(spark, awkward_dir, output):
    reports_path = table_path(awkward_dir, "warehouse_inventory")
    export_inventory.main(["--reports", reports_path, "--output", output])
    datasets = {
        directory.name: read_json_records(directory)
        for directory in Path(output).iterdir()
    }
    fields = {name: set().union(*records) for name, records in datasets.items()}
    assert {len(datasets[name]) for name in ("export", "a", "b")} == {
        len(WAREHOUSE_INVENTORY)
    }
    assert {"data.note", "data.Mango", "data.mango"} <= fields["export"]
    assert (
        fields["a"]
        == {"data.strawberry", "data.pineapple"}
        == fields["export"] - fields["b"]
    )
    assert to_multiset(
        datasets["pa_200_less"] + datasets["pa_200_more"]
    ) == to_multiset(datasets["export"])
    assert all(
        "100" < record["data.pineapple"] < "200" for record in datasets["pa_200_less"]
    )
    assert len(datasets["sample"]) == 1 and datasets["sample"][0] in datasets["export"]


def test_list_tracks_combines_files_and_catalog(spark, awkward_dir, tmp_path, output):
    catalog_arg = f"reference_data={table_path(awkward_dir, 'track_catalog')}"
    files = write_files(tmp_path, TRACK_FILES)
    list_tracks.main(["--files", *files, "--table", catalog_arg, "--output", output])
    assert_matches_sql(spark.read.parquet(output), awkward_dir, UNIONED_TRACKS)


def test_compact_orders_compacts_landed_files_by_day(spark, feed, output):
    compact_orders.main(
        ["--landing", feed, "--target", output, "--rows-per-file", "100"]
    )
    assert to_multiset(spark.read.parquet(output).drop("landed_day")) == to_multiset(
        ORDER_FEED
    )
    assert len(list_data_files(output)) == len({row[-1].date() for row in ORDER_FEED})


def test_nests_charges_from_catalog_table(spark, awkward_dir, output):
    nest_charges.main(
        [*build_table_options(awkward_dir, "hospital_charges"), "--output", output]
    )
    assert_matches_sql(
        spark.read.parquet(output), awkward_dir, hospitals_sql.NESTED_CHARGES
    )


def test_nests_charges_from_csv_files(spark, awkward_dir, tmp_path, output):
    nest_charge_files.main(
        ["--files", *write_files(tmp_path, CHARGE_FILES), "--output", output]
    )
    assert_matches_sql(
        spark.read.parquet(output), awkward_dir, hospitals_sql.NESTED_DELIVERY
    )


def test_estimate_payments_writes_error_metrics(spark, sample_dir, output):
    estimate_payments.main(
        [*build_table_options(sample_dir, "hospital_charges"), "--output", output]
    )
    (metrics,) = read_json_records(f"{output}/errors")
    assert 0 < metrics["model_error"] < metrics["baseline_error"]


def test_quarantined_orders_preserve_raw_values(spark, feed, output):
    validate_orders.main(["--feed", feed, "--output", output])
    clean_df = spark.read.parquet(f"{output}/destination=clean")
    quarantined_rows = to_multiset(
        spark.read.parquet(f"{output}/destination=quarantine").select("raw.*")
    )
    assert quarantined_rows and quarantined_rows <= to_multiset(ORDER_FEED)
    assert clean_df.count() + quarantined_rows.total() == len(ORDER_FEED)


def test_merge_orders_is_idempotent(spark, feed, output):
    snapshots = []
    for _ in range(2):
        merge_orders.main(["--delivery", feed, "--target", output])
        snapshots.append(
            to_multiset(merge_orders.get_current_orders_table(spark, output).read())
        )
    assert snapshots[0] == snapshots[1]
    assert [row[:3] for row in snapshots[0] if row[0] == 3] == [(3, None, None)]


def test_json_deliveries_are_appended_in_order_and_tagged_by_name(
    spark, tmp_path, output
):
    first_path, second_path = write_files(
        tmp_path, {"a.json": ['{"a": [1, 2]}', ""], "b.json": ['{"a": [3]}']}
    )
    options = [
        "--delivery",
        f"mon={first_path}",
        "--delivery",
        f"fri={second_path}",
        "--store",
        output,
    ]
    append_json_deliveries.main(options)
    store = LinkedStore(spark, output)
    assert store.deliveries() == ["mon", "fri"]
    elements_df = sanitize_column_names(store.read()["root_a"])
    assert to_multiset(elements_df.select("_delivery", "a_val")) == to_multiset(
        [("mon", 1), ("mon", 2), ("fri", 3)]
    )


def test_incremental_load_and_stream_ingest_landed_files(
    spark, awkward_dir, feed, tmp_path, output
):
    landing_dir, target_dir, state_dir = (
        str(tmp_path / name) for name in ("landing", "target", "state")
    )
    spark.read.parquet(feed).write.parquet(landing_dir)
    load_new_orders.main(
        ["--landing", landing_dir, "--target", target_dir, "--state", state_dir]
    )
    assert spark.read.parquet(target_dir).count() == len(ORDER_FEED)
    assert Path(state_dir, load_new_orders.JOB_NAME).is_dir()

    options = [
        "--source",
        landing_dir,
        "--output",
        output,
        "--checkpoint",
        f"{state_dir}/stream",
    ]
    run_stream.main(["essential_orders", *options])
    assert_matches_sql(
        spark.read.parquet(output), awkward_dir, orders_sql.ESSENTIAL_ORDERS
    )
