"""Test invariants and error bounds of approximate, sampled or partly nondeterministic queries."""

import bisect
import math
import statistics
from collections import Counter, defaultdict

import pytest

from nestmill.plans.orders import FEED_TEXT_FIELDS
from nestmill.queries import hospitals, inventory, orders, track_files, tracks
from nestmill.queries.hospitals_sql import CLEAN_CHARGES
from nestmill.queries.inventory_sql import ENTRIES_WITHOUT_JOIN_KEYS
from nestmill.queries.track_files_sql import FIELD_TYPES
from tests.brute_force import count_relationalized_columns
from tests.support import (
    assert_matches_sql,
    to_multiset,
    rows,
    fetch_sql_rows,
    parse_json_object,
)


def column(data_dir, table, column_name):
    return [
        value
        for (value,) in fetch_sql_rows(data_dir, f'SELECT "{column_name}" FROM {table}')
    ]


def read_json_objects(data_dir, table, column_name):
    parsed = map(parse_json_object, column(data_dir, table, column_name))
    return [record for record in parsed if record is not None]


def test_sampling_flags_one_track_and_preserves_all_rows(spark, data_dir):
    flagged_df = tracks.tracks_with_sample_flag(spark, data_dir)
    expected_sql = (
        "SELECT track_id, track_name, artist_name, duration FROM track_catalog"
    )
    assert_matches_sql(flagged_df.drop("in_sample"), data_dir, expected_sql)
    sample_flags = [row.in_sample for row in flagged_df.collect()]
    assert None not in sample_flags
    assert sum(sample_flags) == min(1, len(sample_flags))


def test_report_entries_share_one_join_key_per_report(spark, data_dir):
    entries_df = inventory.report_entries(spark, data_dir)
    assert_matches_sql(entries_df.drop("id"), data_dir, ENTRIES_WITHOUT_JOIN_KEYS)
    keys_by_report_id = defaultdict(list)
    for entry in entries_df.collect():
        keys_by_report_id[entry.id].append(entry.key)
    assert None not in keys_by_report_id
    reports = [
        report
        for report in read_json_objects(data_dir, "warehouse_inventory", "data")
        if report
    ]
    assert to_multiset(map(sorted, keys_by_report_id.values())) == to_multiset(
        map(sorted, reports)
    )


def test_inferred_linked_tables_match_brute_force(spark, data_dir):
    expected = count_relationalized_columns(
        read_json_objects(data_dir, "track_json_lines", "line")
    )
    actual_df = track_files.relationalized_columns(spark, data_dir)
    assert to_multiset(actual_df) == to_multiset(
        (*names, *counts) for names, counts in expected.items()
    )


def test_feed_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    profile = rows(orders.feed_profile(spark, data_dir))
    assert [name for name, *_ in profile] == FEED_TEXT_FIELDS
    for name, row_count, null_count, max_length, approx_distinct in profile:
        values = column(data_dir, "order_feed", name)
        distinct_values = {value for value in values if value is not None}
        assert (row_count, null_count) == (len(values), values.count(None))
        assert max_length == max(map(len, distinct_values), default=None)
        assert approx_distinct == pytest.approx(len(distinct_values), rel=0.05)


def test_detects_all_hot_join_keys_with_counts_within_tolerance(spark, data_dir):
    hot_keys = orders.hot_join_keys(spark, data_dir).collect()
    for key, table in orders.JOIN_KEYS.items():
        exact_counts = Counter(
            value for value in column(data_dir, table, key) if value is not None
        )
        estimates = {
            row.key_value: row.estimated_rows for row in hot_keys if row.key_name == key
        }
        assert {
            value
            for value, n in exact_counts.items()
            if n >= 0.01 * exact_counts.total()
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert exact_counts[value] >= 0.005 * exact_counts.total()
            assert abs(estimate - exact_counts[value]) <= 0.002 * exact_counts.total()


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_drg = defaultdict(list)
    valid_charges_sql = f"SELECT drg, covered FROM ({CLEAN_CHARGES}) WHERE drg NOTNULL AND covered NOTNULL"
    for drg, covered in sorted(fetch_sql_rows(data_dir, valid_charges_sql)):
        amounts_by_drg[drg].append(covered)
    quantiles = rows(hospitals.covered_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in quantiles) == [
        (drg, len(a)) for drg, a in amounts_by_drg.items()
    ]
    for drg, count, *estimates in quantiles:
        assert estimates == sorted(estimates)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect.bisect_left(amounts_by_drg[drg], estimate) + 1
            max_rank = bisect.bisect_right(amounts_by_drg[drg], estimate)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_sampled_schema_approximates_full_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    total = len(read_json_objects(data_dir, "track_json_lines", "line"))
    exact_counts = Counter(
        fetch_sql_rows(data_dir, f"SELECT field, kind FROM ({FIELD_TYPES})")
    )
    schema_rows = track_files.sampled_schema(spark, data_dir).collect()
    (sample_size,) = {row.sampled_rows for row in schema_rows}
    assert abs(sample_size - total / 10) <= 1 + 1.5 * math.sqrt(total)
    frequencies = {(row.field, row.kind): row.share for row in schema_rows}
    assert (
        {pair for pair, count in exact_counts.items() if count >= 200}
        <= frequencies.keys()
        <= exact_counts.keys()
    )
    for pair, frequency in frequencies.items():
        assert abs(frequency - exact_counts[pair] / total) <= 2.5 / math.sqrt(
            sample_size
        )


def test_predicts_finite_positive_payment_for_every_row(spark, data_dir):
    predictions_df = hospitals.predicted_payments(spark, data_dir)
    columns = "id AS provider_id, drg, total_pay, id % 5 = 0 AS held_out"
    expected_sql = f"SELECT {columns} FROM ({CLEAN_CHARGES})"
    assert_matches_sql(
        predictions_df.drop("predicted_total_pay"), data_dir, expected_sql
    )
    assert all(
        0 < row.predicted_total_pay < math.inf for row in predictions_df.collect()
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_payment_model_beats_group_median_on_held_out_providers(spark, data_root, size):
    data_dir = str(data_root / size)
    paid_rows = (
        hospitals.predicted_payments(spark, data_dir).where("total_pay > 0").collect()
    )
    training_payments = defaultdict(list)
    for row in paid_rows:
        for group in set() if row.held_out else {row.drg, None}:
            training_payments[group].append(row.total_pay)
    medians = {
        group: statistics.median(values) for group, values in training_payments.items()
    }
    held_out = [row for row in paid_rows if row.held_out]

    def compute_median_relative_error(predict):
        return statistics.median(
            abs(predict(row) / row.total_pay - 1) for row in held_out
        )

    model_error = compute_median_relative_error(lambda row: row.predicted_total_pay)
    baseline_error = compute_median_relative_error(
        lambda row: medians.get(row.drg, medians[None])
    )
    assert model_error <= 0.5 * baseline_error
    (report,) = rows(hospitals.prediction_errors(spark, data_dir))
    assert report == pytest.approx(
        (len(held_out), model_error, baseline_error), rel=0.1
    )
