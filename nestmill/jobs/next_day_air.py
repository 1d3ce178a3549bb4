"""Cast the raw order feed to typed columns and flag orders shipped by next-day air."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestmill.jobs.arguments import build_job_parser
from nestmill.plans import orders
from nestmill.session import job_session
from nestmill.sinks import write_files
from nestmill.sources import read_parquet


def run(spark: SparkSession, feed_path: str) -> DataFrame:
    """Return one typed, flagged order per feed row. Bad values never drop a row or fail the job."""
    feed_df = read_parquet(spark, feed_path, orders.FEED_SCHEMA)
    return orders.flag_next_day_air(orders.cast_orders(feed_df))


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__, feed="the order feed (Parquet)", output="a new Parquet folder"
    )
    args = parser.parse_args(argv)
    with job_session("next_day_air") as spark:
        write_files(run(spark, args.feed), args.output)


if __name__ == "__main__":
    main()
