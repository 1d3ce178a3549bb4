"""Test a typical chain of operators on a dataset small enough to verify by hand."""

from nestmill.operators import (
    drop_null_fields,
    split_fields,
    split_rows,
    unbox,
    unnest,
)
from tests.support import rows, make_text_df


def test_json_reports_are_flattened_and_split(spark):
    reports_df = make_text_df(
        spark, ['{"figs": "15", "kiwis": null}', '{"figs": "70", "kiwis": null}']
    )
    flattened_df = unnest(unbox(reports_df, "text"))
    assert flattened_df.dtypes == [
        ("line_id", "bigint"),
        ("text.figs", "string"),
        ("text.kiwis", "void"),
    ]

    cleaned_df = drop_null_fields(flattened_df)
    column_splits = split_fields(cleaned_df, "`text.figs`", "counts", "rest")
    assert [df.columns for df in column_splits.values()] == [["text.figs"], ["line_id"]]
    row_splits = split_rows(
        cleaned_df, {"`text.figs`": {">": "10", "<": "20"}}, "few", "many"
    )
    assert [rows(df) for df in row_splits.values()] == [[(0, "15")], [(1, "70")]]
