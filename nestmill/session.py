"""Utilities for managing Spark sessions and running actions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Let adaptive query execution split skewed join partitions, even if it adds an extra shuffle.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def job_session(name: str) -> Iterator[SparkSession]:
    """The session of a submitted job. Master and sizing are left to ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    spark = active_session or SparkSession.builder.appName(name).getOrCreate()
    try:
        with apply_default_settings(spark, JOB_SETTINGS):
            yield spark
    finally:
        if not active_session:
            spark.stop()


@contextmanager
def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
