"""Plans for the customer directory (JSON documents listing customers by zip) and its orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from nestmill.columns import with_positional_names
from nestmill.operators import (
    join_skewed,
    join_tables,
    json_to_table,
    repeat_rows,
    union_all,
)

LINES_SCHEMA = "line_id bigint, json string"
DOCUMENT_SCHEMA = "zip bigint, customers array<struct<address: string, id: bigint>>"

CUSTOMERS_PER_CHUNK = 10_000


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse each valid document into a row with ``zip`` and ``customers``; accepts quoted numbers."""
    return json_to_table(lines, "json", DOCUMENT_SCHEMA)


def parse_documents_with_all_fields(lines: DataFrame) -> DataFrame:
    """Like ``parse_documents``, but also include any additional fields found in the input."""
    return json_to_table(lines, "json", pinned=DOCUMENT_SCHEMA)


def explode_customer_listings(docs: DataFrame) -> DataFrame:
    """Return one row per customer listing, with ``zip``, ``customer_id`` and ``address``."""
    return (
        _explode_customers_outer(docs)
        .select("zip", col("customer.id").alias("customer_id"), "customer.address")
        .dropna(subset=["zip", "customer_id"])
    )


def build_address_lookup(docs: DataFrame) -> DataFrame:
    """Return one ``address`` per ``zip`` and ``customer_id``, taking the minimum if several exist."""
    return (
        explode_customer_listings(docs)
        .groupBy("zip", "customer_id")
        .agg(F.min("address").alias("address"))
    )


def join_documents_to_orders(docs: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each document once per order with the same zip. The order-side join key is ``.zip``.

    Orders are pre-aggregated to a count per zip to avoid join skew. The documents are then
    replicated in similarly sized chunks distributed across the cluster.
    """
    joined_df = join_tables(docs, orders.groupBy("zip").count(), "zip", "zip")
    *output_names, _ = joined_df.columns
    positional_df = with_positional_names(joined_df)
    customer_count = coalesce(
        array_size(positional_df.columns[output_names.index("customers")]), lit(0)
    )
    chunk_size = ceil(CUSTOMERS_PER_CHUNK / (customer_count + 1))
    return repeat_rows(positional_df, positional_df.columns[-1], chunk_size).toDF(
        *output_names
    )


def with_listed_addresses(orders: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each order to every listing with the same zip and customer ID, adding ``address``."""
    return join_skewed(orders, explode_customer_listings(docs), ["zip", "customer_id"])


def join_fanout(orders: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute per-zip row counts for both inputs and their join, without running the join."""
    input_dfs = [
        orders.select("zip", lit(1).alias("order")),
        docs.select(
            "zip", lit(1).alias("document"), array_size("customers").alias("listed")
        ),
    ]
    counts_df = (
        union_all(input_dfs)
        .where(col("zip").isNotNull())
        .groupBy("zip")
        .agg(
            count("order").alias("order_rows"),
            count("document").alias("documents"),
            coalesce(F.sum("listed"), lit(0)).alias("customers"),
        )
    )
    return counts_df.withColumns(
        {
            "joined_rows": col("order_rows") * col("documents"),
            "child_rows": col("order_rows") * col("customers"),
        }
    )


def deduplicate_directory(docs: DataFrame) -> DataFrame:
    """Return one document per zip, with its distinct customers sorted by ID and address.

    Customers with a null ID are dropped. Duplicates are removed before the shuffle, so the cost
    per zip depends only on the size of its deduplicated document.
    """
    customer = col("customer")
    id_and_address = when(
        customer["id"].isNotNull(), struct("customer.id", "customer.address")
    )
    sorted_customers = transform(
        sort_array(collect_set(id_and_address)),
        lambda entry: struct(
            entry["address"].alias("address"), entry["id"].alias("id")
        ),
    )
    is_first_in_document = coalesce("position", lit(0)) == 0
    return (
        _explode_customers_outer(docs.where(col("zip").isNotNull()))
        .groupBy("zip")
        .agg(
            count_if(is_first_in_document).alias("documents"),
            sorted_customers.alias("customers"),
        )
    )


def _explode_customers_outer(docs: DataFrame) -> DataFrame:
    """Explode ``customers``, emitting one row with a null position for a null or empty array."""
    return docs.select(
        "zip", posexplode_outer("customers").alias("position", "customer")
    )
