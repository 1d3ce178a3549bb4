"""Cast the order feed to typed columns and quarantine rows with unparseable numbers.

The destination=clean and destination=quarantine partitions are written in one pass and one commit,
so every row lands in exactly one of them. Quarantined rows keep their raw text for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.jobs.arguments import build_job_parser
from nestmill.plans import orders
from nestmill.session import job_session
from nestmill.sources import read_parquet


def run(spark: SparkSession, feed_path: str, output_path: str) -> DataFrame:
    """Write both partitions under ``output_path`` and return their rows."""
    validated_df = orders.validate_orders(
        read_parquet(spark, feed_path, orders.FEED_SCHEMA)
    )
    # With only two output partitions, each task can write its own rows to both without a shuffle.
    validated_df.write.parquet(output_path, partitionBy="destination")
    return read_parquet(spark, output_path, validated_df.schema)


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__, feed="the order feed (Parquet)", output="a new Parquet folder"
    )
    args = parser.parse_args(argv)
    with job_session("validate_orders") as spark:
        run(spark, args.feed, args.output)


if __name__ == "__main__":
    main()
