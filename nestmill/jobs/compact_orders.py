"""Compact the small files in a landing directory into a few large files per daily partition.

Rows are not modified, and the source files are left in place. A rerun overwrites the partitions
it has data for, so it neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nestmill.jobs.arguments import build_job_parser
from nestmill.plans import orders
from nestmill.session import apply_default_settings, job_session
from nestmill.sinks import write_compacted

ROWS_PER_FILE = 1_000_000

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write to ``target`` partitioned by ``landed_day``, and return the full target table."""
    # Limit listing parallelism, or Spark starts a task per delivery directory just to list files.
    with apply_default_settings(
        spark,
        {_LISTING_PARALLELISM_KEY: spark.conf.get("spark.sql.shuffle.partitions")},
    ):
        feed_df = spark.read.schema(orders.FEED_SCHEMA).parquet(
            landing_dir, recursiveFileLookup=True
        )
    dated_df = feed_df.withColumn(
        "landed_day", col("landed_at").cast("date").cast("string")
    )
    return write_compacted(dated_df, target, "landed_day", rows_per_file)


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__,
        landing="the folder with the feed's Parquet files, at any depth",
        target="the folder of the compacted days",
    )
    parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    args = parser.parse_args(argv)
    with job_session("compact_orders") as spark:
        run(spark, args.landing, args.target, args.rows_per_file)


if __name__ == "__main__":
    main()
