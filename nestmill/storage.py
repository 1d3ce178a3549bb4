"""Shared storage for scratch folders, materialized intermediate results and commit logs.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
Returned DataFrames read them lazily, so this module never deletes them.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from bisect import bisect_left
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nestmill.columns import with_positional_names
from nestmill.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nestmill-"))
    return spark.sparkContext.getCheckpointDir()


def generate_unique_name(label: str) -> str:
    """Return ``label`` with a random suffix to avoid collisions between runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(label)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitions and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialize a DataFrame to a new Parquet folder under ``parent`` and read it back.

    Unlike a checkpoint, the staged copy supports column pruning and gives Spark accurate size
    statistics for deciding whether to broadcast it.
    """
    spark = df.sparkSession
    folder = f"{parent or get_shared_folder(spark)}/{generate_unique_name('stage')}"
    output_df = with_positional_names(df)
    output_df.write.parquet(folder)
    return spark.read.schema(output_df.schema).parquet(folder).toDF(*df.columns)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entries sorted by name, skipping hidden ones like markers and checksums."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def commit_path(spark: SparkSession, draft: str, location: str) -> None:
    """Rename a staged file or folder to its final location, failing if that path already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _get_fs_and_path(spark, draft)[1], path
    ):
        raise RuntimeError(f"another writer has committed {location}")


class CommitLog:
    """A log of versioned JSON files that describe the contents of a stored table.

    A writer writes its data to new folders and then appends an entry. Until that entry exists,
    readers see the previous version of the table. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._seen: list[dict[str, Any]] = []

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first. Entries are immutable, so they are cached once read."""
        while not self._lacks(number := len(self._seen) + 1):
            self._seen.append(self._read(number))
        return list(self._seen)

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest entry's version number and content, or ``(0, {})`` for an empty log."""
        # Versions are contiguous, so exponential search finds the latest without listing the log.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=self._lacks)
        return latest_version, self._read(latest_version) if latest_version else {}

    def append(self, number: int, content: dict[str, Any]) -> None:
        """Publish an entry in one step; fails if another writer has taken its number."""
        staging_path = f"{self._folder}/{generate_unique_name('_draft')}"
        file_system, path = _get_fs_and_path(self._spark, staging_path)
        with closing(file_system.create(path, False)) as stream:
            stream.write(json.dumps(content).encode())
        commit_path(self._spark, staging_path, self._entry(number))

    def _read(self, number: int) -> dict[str, Any]:
        file_system, path = _get_fs_and_path(self._spark, self._entry(number))
        with closing(file_system.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def _lacks(self, number: int) -> bool:
        return not exists(self._spark, self._entry(number))

    def _entry(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, which support any store Spark can write to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
