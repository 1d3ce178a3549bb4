"""Run a streaming query once over the available files, or keep it running."""

from __future__ import annotations

from nestmill.jobs.arguments import build_job_parser
from nestmill.plans.customers import LINES_SCHEMA
from nestmill.session import job_session
from nestmill.sources import read_parquet
from nestmill.streaming import Flow, customers, hospitals, inventory, orders

STREAMS = {
    "essential_orders": orders.essential_orders,
    "first_copies": orders.stream_deduplicated_orders,
    "addressed_orders": orders.stream_enriched_orders,
    "hourly_counts": orders.stream_hourly_counts,
    "routed_reports": inventory.route_reports,
    "current_stock": inventory.upsert_current_stock,
    "linked_documents": customers.stream_relationalized_documents,
    "nested_charges": hospitals.stream_nested_charges,
}


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(
        __doc__,
        source="the folder in which files arrive",
        output="the folder that the stream fills",
        checkpoint="the folder that keeps the stream's progress and state",
    )
    parser.add_argument("stream", choices=STREAMS)
    parser.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such steps"
    )
    parser.add_argument(
        "--directory", help="the customer directory, for addressed_orders"
    )
    args = parser.parse_args(argv)
    if (args.stream == "addressed_orders") != bool(args.directory):
        parser.error("--directory goes with addressed_orders, and only with it")
    with job_session(args.stream) as spark:
        paths = (args.source, args.output, args.checkpoint)
        static_dfs = (
            [read_parquet(spark, args.directory, LINES_SCHEMA)]
            if args.directory
            else []
        )
        STREAMS[args.stream](
            Flow(spark, *paths, args.every, args.files_per_batch), *static_dfs
        )


if __name__ == "__main__":
    main()
