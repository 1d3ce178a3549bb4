"""Incrementally append typed orders from deliveries that have not been loaded yet.

Processed files are tracked in a checkpoint under the job name. An interrupted run is resumed by
the next one without losing or duplicating rows, and a run that finds no new files is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nestmill.jobs.arguments import build_job_parser
from nestmill.plans import orders
from nestmill.session import job_session
from nestmill.storage import list_entries
from nestmill.streaming import Flow

JOB_NAME = "load_new_orders"


def run(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint_dir: str,
    *,
    job_name: str = JOB_NAME,
    run_no: int | None = None,
) -> DataFrame:
    """Load new files from ``landing_dir`` and return the full target table.

    Rows are tagged with ``run_no``, which defaults to one more than that of the last run that
    loaded data.
    """
    if run_no is None:
        previous_runs = [
            int(name.removeprefix("run_no=")) for name in list_entries(spark, target)
        ]
        run_no = max(previous_runs, default=0) + 1
    flow = Flow(spark, landing_dir, target, f"{checkpoint_dir}/{job_name}")
    typed_df = orders.cast_orders(flow.read(orders.FEED_SCHEMA), "landed_at")
    tagged_df = typed_df.withColumn("run_no", lit(run_no).cast("bigint"))
    return flow.append(tagged_df, partition_by="run_no")


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__,
        landing="the folder in which Parquet deliveries arrive",
        target="the Parquet folder to append to",
        state="the folder in which jobs record what they have loaded",
    )
    parser.add_argument(
        "--job-name", default=JOB_NAME, help="the name of this job's record"
    )
    parser.add_argument(
        "--run-no", type=int, help="this run's number, if a scheduler counts them"
    )
    args = parser.parse_args(argv)
    with job_session(args.job_name) as spark:
        paths = (args.landing, args.target, args.state)
        run(spark, *paths, job_name=args.job_name, run_no=args.run_no)


if __name__ == "__main__":
    main()
