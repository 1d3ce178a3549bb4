"""List the addresses of all customers in zip codes that have essential orders.

Essential orders are joined to the customer directory documents on zip code. The result is
relationalized into the linked tables root and root_customers. Addresses come from root_customers,
so a customer appears once per combination of directory entry and essential order in that zip code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from nestmill.jobs.arguments import build_job_parser
from nestmill.operators import Tables, apply_mapping, drop_fields, relationalize
from nestmill.plans import customers, orders
from nestmill.session import job_session
from nestmill.sinks import write_tables
from nestmill.sources import read_parquet

ADDRESS_MAPPINGS = [
    ("`customers.val.address`", "string", "address", "string"),
    ("`customers.val.id`", "long", "cust_id", "string"),
]


def run(spark: SparkSession, feed_path: str, directory_path: str) -> Tables:
    """Return the ``root``, ``root_customers`` and ``addresses`` tables."""
    essential_df = orders.essential_orders(
        read_parquet(spark, feed_path, orders.FEED_SCHEMA)
    )
    lines_df = read_parquet(spark, directory_path, customers.LINES_SCHEMA)
    joined_df = customers.join_documents_to_orders(
        customers.parse_documents_with_all_fields(lines_df), essential_df
    )
    tables = relationalize(drop_fields(joined_df, "`.zip`"))
    return Tables(
        tables, addresses=apply_mapping(tables["root_customers"], ADDRESS_MAPPINGS)
    )


def main(argv: list[str] | None = None) -> None:
    args = build_job_parser(
        __doc__,
        feed="the order feed (Parquet)",
        directory="the customer directory, one JSON text per row (Parquet)",
        output="a folder that gets one new Parquet folder per table",
    ).parse_args(argv)
    with job_session("customer_addresses") as spark:
        write_tables(run(spark, args.feed, args.directory), args.output)


if __name__ == "__main__":
    main()
