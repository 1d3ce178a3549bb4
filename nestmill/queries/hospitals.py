"""Queries on hospital charges from the catalog table and the subsequent CSV delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nestmill.columns import top_level_column, sanitize_column_names
from nestmill.jobs import (
    catalog_charge_files,
    estimate_payments,
    nest_charge_files,
    nest_charges,
)
from nestmill.operators import count_unresolved, describe_text_columns, map_values
from nestmill.plans import hospitals, payment_model
from nestmill.queries.inputs import register_temp_tables, load, create_flow
from nestmill.sources import (
    parse_csv_lines,
    read_csv,
    skipped_csv_lines,
    text_schema,
    write_line_files,
)
from nestmill.storage import generate_unique_name, new_scratch_path
from nestmill.streaming import hospitals as streams

CHARGES = "hospital_charges"
DELIVERY = "charge_csv_lines"
CATALOG_DATABASE = "payments"

# Output column names for the three amounts with the currency symbol stripped.
STRIPPED_AMOUNT_COLUMNS = ["ACC", "ATP", "AMP"]


def nested_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that writes the catalog's charges as nested Parquet and return its output."""
    with register_temp_tables(spark, data_dir, CHARGES) as database:
        return nest_charges.run(spark, database, new_scratch_path(spark, "charges"))


def unresolved_provider_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose provider ID would be null after casting to bigint."""
    return count_unresolved(load(spark, data_dir, CHARGES), "provider_id", "long")


def stripped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the first character of each amount with a Python function, keeping the original columns."""
    column_mapping = dict(zip(STRIPPED_AMOUNT_COLUMNS, hospitals.AMOUNT_COLUMNS))
    amounts_df = load(spark, data_dir, CHARGES).select(
        "provider_id", "drg_definition", *column_mapping.values()
    )
    return map_values(amounts_df, lambda amount: amount[1:], "string", column_mapping)


def charge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean charges and payments by diagnosis group and state."""
    return hospitals.summarize_charges(_load_charges(spark, data_dir))


def provider_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider, resolving conflicting spellings to the most frequent variant."""
    return hospitals.deduplicate_providers(_load_charges(spark, data_dir))


def covered_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of covered charges per diagnosis group."""
    return hospitals.compute_covered_quantiles(_load_charges(spark, data_dir))


def predicted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's predicted total payment from the estimation job, which also reports error metrics."""
    output_path = new_scratch_path(spark, "payments")
    estimates_df = estimate_payments.run(load(spark, data_dir, CHARGES), output_path)[
        "estimates"
    ]
    return estimates_df.select(
        "provider_id", "drg", "total_pay", "held_out", "predicted_total_pay"
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the payment model against the group-median baseline on held-out providers."""
    predictions_df = payment_model.predict_held_out(
        hospitals.select_amounts(_load_charges(spark, data_dir))
    )
    return payment_model.compute_held_out_errors(predictions_df)


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files as string columns with sanitized header names."""
    files = _write_delivery_files(
        spark, data_dir, new_scratch_path(spark, "charge_files")
    )
    schema = None if files else text_schema(hospitals.CSV_COLUMNS)
    return sanitize_column_names(read_csv(spark, files, schema))


def skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines skipped during parsing, with the file name and reason."""
    return skipped_csv_lines(
        load(spark, data_dir, DELIVERY), len(hospitals.CSV_COLUMNS)
    )


def delivered_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column from all records."""
    return describe_text_columns(_delivery(spark, data_dir))


def nested_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that writes the CSV delivery as nested Parquet and return its output."""
    scratch_dir = new_scratch_path(spark, "charges")
    files = _write_delivery_files(spark, data_dir, f"{scratch_dir}/files")
    return nest_charge_files.run(spark, files, f"{scratch_dir}/nested")


def cataloged_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV delivery into a typed catalog table and return its rows.

    ``stored_types`` lists the inferred types. Columns with an unexpected type are returned as null.
    """
    scratch_dir = new_scratch_path(spark, "charges")
    table_name = generate_unique_name("delivery")
    files = _write_delivery_files(spark, data_dir, f"{scratch_dir}/files")
    stored_df = catalog_charge_files.run(
        spark, files, CATALOG_DATABASE, table_name, scratch_dir
    )
    spark.sql(f"DROP TABLE {CATALOG_DATABASE}.{table_name}")
    columns = []
    for name, dtype in stored_df.dtypes:
        expected = "bigint" if name in hospitals.INTEGER_COLUMNS else "string"
        columns.append(
            top_level_column(name)
            if dtype == expected
            else lit(None).cast(expected).alias(name)
        )
    stored_types = lit(",".join(dtype for _, dtype in stored_df.dtypes)).alias(
        "stored_types"
    )
    return sanitize_column_names(stored_df.select(*columns, stored_types))


def delivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that differ between the CSV delivery and the catalog table."""
    delivery_df = hospitals.nest_charges(_delivery(spark, data_dir))
    return hospitals.diff_delivery_amounts(_load_charges(spark, data_dir), delivery_df)


def streamed_nested_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a landing directory into nested records and return the output."""
    landing_dir = new_scratch_path(spark, "charge_files")
    _write_delivery_files(spark, data_dir, landing_dir)
    return streams.stream_nested_charges(create_flow(spark, landing_dir))


def _load_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospitals.nest_charges(load(spark, data_dir, CHARGES))


def _delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_lines(load(spark, data_dir, DELIVERY), hospitals.CSV_COLUMNS)


def _write_delivery_files(
    spark: SparkSession, data_dir: str, output_path: str
) -> list[str]:
    return write_line_files(load(spark, data_dir, DELIVERY), output_path, header=True)
