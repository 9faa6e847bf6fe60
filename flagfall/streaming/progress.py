"""Start checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flagfall.session import override_settings
from flagfall.storage import Location

BatchWriter = Callable[[DataFrame, int], None]

# RocksDB lets state exceed executor memory, and changelog checkpointing keeps commits small.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    source_dir: Location, schema: StructType | str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read Parquet files as a stream from a directory and all of its subdirectories."""
    reader = source_dir.spark.readStream.schema(schema)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch
    )
    return reader.parquet(source_dir.pattern)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available data and terminates. ``state_partitions`` sets the number of state
    store partitions for a streaming aggregation and is fixed for the lifetime of the checkpoint.
    It defaults to the session's number of shuffle partitions.
    """

    checkpoint: Location
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, stream: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start or resume a query, calling ``write_batch`` with each micro-batch and its ID."""
        return self._start(stream, write_batch, "append")

    def start_aggregate(
        self, totals: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start or resume an aggregation in update mode; each batch contains the changed groups."""
        settings = dict(_ROCKSDB_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        # A query copies the session's settings when it starts.
        with override_settings(totals.sparkSession, settings):
            return self._start(totals, write_batch, "update")

    def _start(
        self, stream: DataFrame, write_batch: BatchWriter, mode: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).trigger(**trigger)
        return writer.foreachBatch(write_batch).start(
            checkpointLocation=self.checkpoint.path
        )
