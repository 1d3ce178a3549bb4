"""Hospital charge transforms. The input has one row per provider and DRG, with string IDs and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from nestmill.columns import sanitize_column_names
from nestmill.functions import chop
from nestmill.operators import (
    apply_mapping,
    count_differences,
    drop_unresolved,
    group_quantiles,
    most_frequent_rows,
    resolve_choice,
)

# Header columns of a CSV delivery. The catalog table uses the same names with underscores.
CSV_COLUMNS = [
    "drg definition",
    "provider id",
    "provider name",
    "provider city",
    "provider state",
    "provider zip code",
    "hospital referral region description",
    "total discharges",
    "average covered charges",
    "average total payments",
    "average medicare payments",
]

INTEGER_COLUMNS = ["provider zip code", "total discharges"]

AMOUNT_COLUMNS = [
    "average_covered_charges",
    "average_total_payments",
    "average_medicare_payments",
]

# Mappings from the cleaned columns to the nested output schema.
NESTED_MAPPINGS = [
    ("drg_definition", "string", "drg", "string"),
    ("provider_id", "long", "provider.id", "long"),
    ("provider_name", "string", "provider.name", "string"),
    ("provider_city", "string", "provider.city", "string"),
    ("provider_state", "string", "provider.state", "string"),
    ("provider_zip_code", "long", "provider.zip", "long"),
    ("hospital_referral_region_description", "string", "rr", "string"),
    ("average_covered_charges", "string", "charges.covered", "double"),
    ("average_total_payments", "string", "charges.total_pay", "double"),
    ("average_medicare_payments", "string", "charges.medicare_pay", "double"),
]


def nest_charges(raw_df: DataFrame) -> DataFrame:
    """Map raw charges to the nested output schema, dropping rows without an integer provider ID.

    Accepts the catalog table or a CSV delivery. The first character of each amount (the currency
    symbol) is stripped. If the remainder is not numeric, the amount is null and the row is kept.
    """
    cast_specs = [("provider_id", "cast:long"), ("provider_zip_code", "cast:long")]
    valid_df = drop_unresolved(
        resolve_choice(sanitize_column_names(raw_df), cast_specs), "provider_id"
    )
    stripped_df = valid_df.withColumns(
        {name: chop(col(name)) for name in AMOUNT_COLUMNS}
    )
    return apply_mapping(stripped_df, NESTED_MAPPINGS)


def select_amounts(charges_df: DataFrame) -> DataFrame:
    """Select ``provider_id``, ``drg`` and the three amount columns from nested records."""
    return charges_df.select(
        col("provider.id").alias("provider_id"), "drg", "charges.*"
    )


def summarize_charges(charges_df: DataFrame) -> DataFrame:
    """Compute row counts, provider counts and unweighted mean amounts per diagnosis group and state."""
    return (
        charges_df.select("drg", "provider.state", "provider.id", "charges.*")
        .dropna(subset=["drg", "state"])
        .groupBy("drg", "state")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("provider_count"),
            avg("covered").alias("mean_covered"),
            avg("total_pay").alias("mean_total_pay"),
            avg("medicare_pay").alias("mean_medicare_pay"),
        )
    )


def deduplicate_providers(charges_df: DataFrame) -> DataFrame:
    """Return one row per provider, keeping its most frequent combination of attributes."""
    providers_df = charges_df.select("provider.*", "rr").withColumnRenamed(
        "id", "provider_id"
    )
    return most_frequent_rows(providers_df, "provider_id")


def compute_covered_quantiles(charges_df: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of covered charges per diagnosis group."""
    amounts_df = select_amounts(charges_df).where(col("drg").isNotNull())
    return group_quantiles(
        amounts_df, "drg", "covered", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def diff_delivery_amounts(table_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Return the amount rows whose occurrence counts differ between the table and a new delivery."""
    return count_differences(
        select_amounts(table_df),
        select_amounts(delivery_df),
        "table_count",
        "delivery_count",
    )
