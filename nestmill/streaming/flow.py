"""Source, sink and checkpoint handling for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from nestmill.columns import Paths, as_list
from nestmill.operators import Tables
from nestmill.session import apply_default_settings
from nestmill.sinks import KeyedTable
from nestmill.sinks.files import FORMAT_OPTIONS, sanitize_folder_name, read_back
from nestmill.storage import exists, generate_unique_name, commit_path

# Use RocksDB so that unbounded state does not have to fit in the executor heap. Row count tracking
# is disabled because that progress metric costs an extra lookup on every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Flow:
    """A streaming pipeline from files arriving in ``source`` to the ``output`` folder.

    Restarting with the same ``checkpoint`` resumes processing without losing or duplicating rows.
    By default, it processes all available files and returns. Set ``every`` to a trigger interval
    such as ``"1 minute"`` to keep it running. ``files_per_batch`` limits the micro-batch size so
    that a backlog is processed incrementally.
    """

    spark: SparkSession
    source: str
    output: str
    checkpoint: str
    every: str | None = None
    files_per_batch: int | None = None

    def read(
        self, schema: str | StructType, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Read the source files as a streaming DataFrame with the given schema."""
        reader = (
            self.spark.readStream.format(file_format).schema(schema).options(**options)
        )
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.source)

    def append(
        self,
        stream: DataFrame,
        file_format: str = "parquet",
        *,
        partition_by: Paths = (),
    ) -> DataFrame:
        """Append the stream's rows to the output and return the full output table."""
        _await_termination(
            [self._start_appending(stream, file_format, as_list(partition_by))]
        )
        return read_back(self.spark, self.output, file_format, stream.schema)

    def append_batches(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Like ``append``, for operations that need a static DataFrame, such as a salted join.

        Each micro-batch is passed through ``transform``, written to a staging folder and renamed
        to ``batch=N``. When a batch is replayed, that folder is either complete or absent.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_path = f"{self.output}/batch={batch_id}"
            if not exists(self.spark, batch_path):
                staging_path = f"{self.output}/{generate_unique_name('_draft')}"
                transform(batch_df).write.parquet(staging_path)
                commit_path(self.spark, staging_path, batch_path)

        _await_termination([self._start(stream.writeStream.foreachBatch(append_batch))])
        output_paths = [self.output] if exists(self.spark, self.output) else []
        return self.spark.read.schema(schema).parquet(*output_paths).drop("batch")

    def append_tables(self, streams: Mapping[str, DataFrame]) -> Tables:
        """Append each stream to a Parquet subfolder named after it and return the output tables."""
        flows = {name: self._below(sanitize_folder_name(name)) for name in streams}
        _await_termination(
            [
                flows[name]._start_appending(df, "parquet", [])
                for name, df in streams.items()
            ]
        )
        return Tables(
            (name, read_back(self.spark, flows[name].output, "parquet", df.schema))
            for name, df in streams.items()
        )

    def merge(self, stream: DataFrame, table: KeyedTable) -> DataFrame:
        """Upsert each micro-batch's new or changed rows into ``table`` and return its contents.

        The merge is idempotent, so replaying a batch after a restart has no effect.
        """
        writer = stream.writeStream.outputMode("update")
        _await_termination(
            [
                self._start(
                    writer.foreachBatch(lambda batch_df, _: table.merge(batch_df))
                )
            ]
        )
        return table.read()

    def _below(self, name: str) -> Flow:
        return replace(
            self, output=f"{self.output}/{name}", checkpoint=f"{self.checkpoint}/{name}"
        )

    def _start_appending(
        self, stream: DataFrame, file_format: str, partition_by: list[str]
    ) -> StreamingQuery:
        writer = stream.writeStream.format(file_format).partitionBy(*partition_by)
        return self._start(
            writer.options(**FORMAT_OPTIONS[file_format], path=self.output)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with apply_default_settings(self.spark, _STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def _await_termination(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
