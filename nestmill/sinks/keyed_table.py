"""A merge-on-read table with one row per key, maintained by upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nestmill.columns import top_level_column
from nestmill.functions import data_type
from nestmill.operators import latest_rows
from nestmill.storage import CommitLog, generate_unique_name, list_entries


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet-backed table that keeps the row with the greatest ``order_by`` for each ``key``.

    Merges are idempotent and commutative, so a batch may be replayed or merged out of order.

    Each merge writes its batch to a new folder, called a *run*, and reads deduplicate by key across
    runs. The newest runs are compacted into one whenever they total at least half the size of the
    preceding run. As a result, a table of n rows has about log n runs, each row is rewritten about
    log n times, and a small batch alone never rewrites a large run.

    New runs are committed atomically in one log entry, so an interrupted merge has no effect.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    order_by: Sequence[str]

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        _, runs = self._current()
        df = self._rows_of(runs)
        return latest_rows(df, self.key, self.order_by) if len(runs) > 1 else df

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch, inserting rows for new keys and replacing outdated rows."""
        version, runs = self._current()
        pending_runs = self._write_run(
            updates_df.select(*map(top_level_column, data_type(self.schema).names))
        )
        while runs and 2 * sum(pending_runs.values()) >= next(reversed(runs.values())):
            pending_runs.update([runs.popitem()])
        if len(pending_runs) > 1:
            pending_runs = self._write_run(self._rows_of(pending_runs))
        if any(pending_runs.values()):
            self._log().append(version + 1, {"runs": runs | pending_runs})

    def compact(self) -> None:
        """Rewrite the table as a single run, which can be read without a shuffle."""
        version, runs = self._current()
        if len(runs) > 1:
            self._log().append(
                version + 1, {"runs": self._write_run(self._rows_of(runs))}
            )

    def superseded_folders(self) -> list[str]:
        """List unreferenced run folders. They are safe to delete while no merge is running."""
        _, active_runs = self._current()
        all_runs = list_entries(self.spark, f"{self.path}/data")
        return [
            self._folder(run_id) for run_id in all_runs if run_id not in active_runs
        ]

    def _write_run(self, df: DataFrame) -> dict[str, int]:
        run_id = generate_unique_name("run")
        latest_rows(df, self.key, self.order_by).write.parquet(self._folder(run_id))
        return {run_id: self._rows_of([run_id]).count()}

    def _current(self) -> tuple[int, dict[str, int]]:
        """Return the latest commit version and the row count of each of its runs, oldest first."""
        version, entry = self._log().latest()
        return version, entry["runs"] if version else {}

    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/commits")

    def _rows_of(self, run_ids: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, run_ids))

    def _folder(self, run_id: str) -> str:
        return f"{self.path}/data/{run_id}"
