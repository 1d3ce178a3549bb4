"""Compare every query expressible in SQL against DuckDB on typical, edge-case and empty tables."""

import pytest

from nestmill.operators import skew
from nestmill.queries import (
    customers,
    customers_sql,
    hospitals,
    hospitals_sql,
    inventory,
    inventory_sql,
    legislators,
    legislators_sql,
    orders,
    orders_sql,
    people,
    people_sql,
    track_files,
    track_files_sql,
    tracks,
    tracks_sql,
)
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    temporary_spark_conf,
    get_physical_plan,
)

REFERENCE_SQL = {
    customers.addresses_in_essential_zips: customers_sql.ADDRESSES_IN_ESSENTIAL_ZIPS,
    customers.deduplicated_directory: customers_sql.DEDUPLICATED_DIRECTORY,
    customers.delivery_addresses: customers_sql.DELIVERY_ADDRESSES,
    customers.parsed_documents: customers_sql.PARSED_DOCUMENTS,
    customers.documents_of_essential_orders: customers_sql.DOCUMENTS_OF_ESSENTIAL_ORDERS,
    customers.join_fanout: customers_sql.JOIN_FANOUT,
    customers.streamed_enriched_orders: customers_sql.ENRICHED_ORDERS,
    customers.streamed_listings: customers_sql.LISTINGS,
    hospitals.cataloged_delivery: hospitals_sql.CATALOGED_DELIVERY,
    hospitals.charge_summary: hospitals_sql.CHARGE_SUMMARY,
    hospitals.stripped_amounts: hospitals_sql.STRIPPED_AMOUNTS,
    hospitals.delivered_column_types: hospitals_sql.DELIVERED_COLUMN_TYPES,
    hospitals.delivered_records: hospitals_sql.DELIVERED_RECORDS,
    hospitals.delivery_differences: hospitals_sql.DELIVERY_DIFFERENCES,
    hospitals.nested_charges: hospitals_sql.NESTED_CHARGES,
    hospitals.nested_delivery: hospitals_sql.NESTED_DELIVERY,
    hospitals.provider_table: hospitals_sql.PROVIDER_TABLE,
    hospitals.skipped_lines: hospitals_sql.SKIPPED_LINES,
    hospitals.streamed_nested_delivery: hospitals_sql.NESTED_DELIVERY,
    hospitals.unresolved_provider_ids: hospitals_sql.UNRESOLVED_PROVIDER_IDS,
    inventory.column_split: inventory_sql.COLUMN_SPLIT,
    inventory.exported_reports: inventory_sql.FLAT_STOCK,
    inventory.populated_columns: inventory_sql.POPULATED_COLUMNS,
    inventory.low_stock_by_python_rules: inventory_sql.LOW_STOCK_FIELDS,
    inventory.numeric_row_split: inventory_sql.NUMERIC_ROW_SPLIT,
    inventory.csv_round_trip_reports: inventory_sql.RAW_REPORTS,
    inventory.stock_totals: inventory_sql.STOCK_TOTALS,
    inventory.streamed_current_stock: inventory_sql.CURRENT_STOCK,
    inventory.streamed_row_split: inventory_sql.TEXT_ROW_SPLIT,
    inventory.text_row_split: inventory_sql.TEXT_ROW_SPLIT,
    inventory.parsed_reports: inventory_sql.PARSED_REPORTS,
    legislators.careers: legislators_sql.CAREERS,
    legislators.colliding_columns: legislators_sql.COLLIDING_COLUMNS,
    legislators.contact_lookup: legislators_sql.CONTACT_LOOKUP,
    legislators.database_stats: legislators_sql.DATABASE_STATS,
    legislators.history_by_organization: legislators_sql.HISTORY_BY_ORGANIZATION,
    legislators.identity_groups: legislators_sql.IDENTITY_GROUPS,
    legislators.join_losses: legislators_sql.UNMATCHED_ROWS,
    legislators.joined_child_rows: legislators_sql.JOINED_CHILD_ROWS,
    legislators.ordered_contacts: legislators_sql.ORDERED_CONTACTS,
    legislators.published_history: legislators_sql.HISTORY,
    legislators.single_file_stats: legislators_sql.SINGLE_FILE_STATS,
    orders.essential_by_python_rules: orders_sql.ESSENTIAL_ORDERS,
    orders.flagged_orders: orders_sql.FLAGGED_ORDERS,
    orders.streamed_essential_orders: orders_sql.ESSENTIAL_ORDERS,
    orders.streamed_deduplicated_orders: orders_sql.DEDUPLICATED_ORDERS,
    orders.streamed_hourly_counts: orders_sql.HOURLY_COUNTS,
    orders.validated_orders: orders_sql.VALIDATED_ORDERS,
    people.over_age: people_sql.OVER_AGE,
    track_files.leaves: track_files_sql.LEAVES,
    track_files.merged_schema: track_files_sql.MERGED_SCHEMA,
    track_files.reconciliation: track_files_sql.RECONCILIATION,
    track_files.resolved_fields: track_files_sql.RESOLVED_FIELDS,
    track_files.schema_drift: track_files_sql.SCHEMA_DRIFT,
    track_files.skipped_lines: track_files_sql.SKIPPED_LINES,
    track_files.unioned_tracks: track_files_sql.UNIONED_TRACKS,
    tracks.credited_roles: tracks_sql.CREDITED_ROLES,
    tracks.populated_fields: tracks_sql.POPULATED_FIELDS,
    tracks.flat_tracks: tracks_sql.FLAT_TRACKS,
    tracks.genre_table: tracks_sql.GENRE_TABLE,
    tracks.rebuilt_tracks: tracks_sql.REBUILT_TRACKS,
    tracks.releases: tracks_sql.RELEASES,
    tracks.root_table: tracks_sql.ROOT_TABLE,
    tracks.projected_tracks: tracks_sql.PROJECTED_TRACKS,
    tracks.updated_catalog: tracks_sql.UPDATED_CATALOG,
}
ORDERED_QUERIES = {legislators.contact_lookup, legislators.ordered_contacts}
JOIN_QUERIES = [
    customers.delivery_addresses,
    customers.documents_of_essential_orders,
    customers.streamed_enriched_orders,
    legislators.careers,
    legislators.colliding_columns,
    legislators.join_losses,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, REFERENCE_SQL[query], ordered=query in ORDERED_QUERIES
    )
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_salting_preserves_results(spark, sample_dir, query, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 30)
    with temporary_spark_conf(spark, NO_BROADCAST):
        assert_matches_sql(query(spark, sample_dir), sample_dir, REFERENCE_SQL[query])


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "GreaterThan(age,20)" in get_physical_plan(
        people.over_age(spark, sample_dir)
    )
    plan = get_physical_plan(customers.join_fanout(spark, sample_dir))
    assert "EqualTo(essential_item,YES)" in plan
    assert "ReadSchema: struct<essential_item:string,zipcode:string>" in plan


def test_split_queries_use_single_scan(spark, sample_dir):
    for query in (
        inventory.column_split,
        inventory.text_row_split,
        inventory.numeric_row_split,
    ):
        assert get_physical_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_csv_header_validation_adds_one_scan(spark, sample_dir):
    assert (
        get_physical_plan(hospitals.delivered_column_types(spark, sample_dir)).count(
            "FileScan"
        )
        == 2
    )


def test_streaming_from_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_feed"):
        orders.streamed_essential_orders(spark, str(tmp_path))
