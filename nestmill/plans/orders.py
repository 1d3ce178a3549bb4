"""Order feed transforms. Raw records are strings and include duplicates, corrections and invalid numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from nestmill.operators import apply_mapping, distinct_rows

FEED_SCHEMA = (
    "order_id string, customer_id string, essential_item string, timestamp string, "
    "zipcode string, landed_at timestamp_ntz"
)
LANDED_ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, essential_item string, timestamp bigint, "
    "zip bigint, landed_at timestamp_ntz"
)

# Mappings from the feed's string fields to their target names and types.
ORDER_MAPPINGS = [
    ("order_id", "string", "order_id", "long"),
    ("customer_id", "string", "customer_id", "long"),
    ("essential_item", "string", "essential_item", "string"),
    ("timestamp", "string", "timestamp", "long"),
    ("zipcode", "string", "zip", "long"),
]
FEED_TEXT_FIELDS = [source for source, *_ in ORDER_MAPPINGS]

# The flag value for essential orders, and the zip code served by next-day air.
ESSENTIAL = "YES"
NEXT_DAY_AIR_ZIP = 75034

# Larger timestamps are either in milliseconds or invalid.
MAX_EPOCH_SECONDS = 9_999_999_999


def cast_orders(feed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast feed rows to typed orders, keeping ``passthrough_cols``. Invalid numbers become null."""
    dtypes = dict(feed_df.dtypes)
    return apply_mapping(
        feed_df,
        ORDER_MAPPINGS + [(c, dtypes[c], c, dtypes[c]) for c in passthrough_cols],
    )


def essential_orders(feed_df: DataFrame) -> DataFrame:
    """Return the typed orders whose ``essential_item`` exactly matches ``ESSENTIAL``."""
    return cast_orders(feed_df).where(_is_essential())


def flag_next_day_air(orders_df: DataFrame) -> DataFrame:
    """Add ``next_day_air``: true for the next-day-air zip code and null otherwise."""
    return orders_df.withColumn("next_day_air", when(_is_next_day_air(), True))


def validate_orders(feed_df: DataFrame) -> DataFrame:
    """Cast orders and flag cast failures so that invalid numbers are not silently nulled.

    ``failed_fields`` lists the non-null fields that failed to cast. Failed rows have ``destination``
    set to ``quarantine`` and keep the original record in ``raw``; all others are marked ``clean``.
    """
    typed_df = cast_orders(feed_df.withColumn("raw", struct("*")), "raw")
    cast_failures = [
        when(col("raw")[source].isNotNull() & col(target).isNull(), source)
        for source, _, target, _ in ORDER_MAPPINGS
    ]
    validated_df = typed_df.withColumn(
        "failed_fields", nullif(concat_ws(",", *cast_failures), lit(""))
    )
    has_failures = col("failed_fields").isNotNull()
    return validated_df.withColumns(
        {
            "raw": when(has_failures, col("raw")),
            "destination": when(has_failures, "quarantine").otherwise("clean"),
        }
    )


def deduplicate_orders(feed_df: DataFrame) -> DataFrame:
    """Return distinct typed orders with a non-null ID. Corrections are kept as separate rows."""
    return distinct_rows(cast_orders(feed_df).where(col("order_id").isNotNull()))


def count_orders_by_hour(feed_df: DataFrame) -> DataFrame:
    """Count total, essential and next-day-air rows per hour of the order timestamp."""
    epoch_seconds = col("timestamp")
    return (
        cast_orders(feed_df)
        .where(epoch_seconds.between(0, MAX_EPOCH_SECONDS))
        .groupBy((epoch_seconds - epoch_seconds % 3600).alias("hour_start"))
        .agg(
            count("*").alias("order_rows"),
            count_if(_is_essential()).alias("essential_rows"),
            count_if(_is_next_day_air()).alias("next_day_air_rows"),
        )
    )


def _is_essential() -> Column:
    return col("essential_item") == ESSENTIAL


def _is_next_day_air() -> Column:
    return col("zip") == NEXT_DAY_AIR_ZIP
