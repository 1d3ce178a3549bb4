"""Flatten JSON deliveries with arbitrary schemas and append them to stored linked tables.

The schema evolves: new fields become columns, new arrays become child tables, and columns whose
type changes are widened. Deliveries whose name is already stored are skipped, so the job is
idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from nestmill.jobs.arguments import build_job_parser, parse_name_and_path
from nestmill.operators import relationalize_json
from nestmill.session import job_session, run_concurrently
from nestmill.sinks import LinkedStore
from nestmill.sources import read_lines


def run(deliveries: Mapping[str, DataFrame], column: str, store: LinkedStore) -> None:
    """Parse the JSON ``column`` of new deliveries concurrently and append them in input order."""
    loaded_names = set(store.deliveries())
    new_names = [name for name in deliveries if name not in loaded_names]
    parse_tasks = [
        partial(relationalize_json, deliveries[name], column) for name in new_names
    ]
    for name, tables in zip(new_names, run_concurrently(store.spark, parse_tasks)):
        store.append(name, tables)


def main(argv: list[str] | None = None) -> None:
    parser = build_job_parser(__doc__, store="the folder of the tables")
    parser.add_argument(
        "--delivery",
        required=True,
        action="append",
        type=parse_name_and_path,
        metavar="NAME=PATH",
        help="a JSON file or a folder of them; may be repeated, oldest first",
    )
    args = parser.parse_args(argv)
    with job_session("append_json_deliveries") as spark:
        deliveries = {name: read_lines(spark, path) for name, path in args.delivery}
        run(deliveries, "value", LinkedStore(spark, args.store))


if __name__ == "__main__":
    main()
