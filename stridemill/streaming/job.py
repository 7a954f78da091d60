"""Run a streaming query and manage its output tables."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridemill.errors import LostOutputError
from stridemill.frames import create_local_dataframe, run_concurrently
from stridemill.sources import files
from stridemill.streaming.sinks import AppendTable, KeyedTable, commit_journal
from stridemill.workspace import is_local

# State grows with the number of requests and subjects, so keep it in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Writes each micro-batch of ``stream`` to ``tables``, stored in ``folder`` alongside the checkpoint.

    Restarting with the same ``folder`` resumes from the checkpoint without data loss or duplicates.
    """

    stream: DataFrame
    folder: str
    tables: Sequence[AppendTable | KeyedTable]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start the job. ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._write
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        spark = self.stream.sparkSession
        settings = dict(STATE_SETTINGS)
        if is_local(spark):
            # Each partition opens and commits its own state store; the default of 200 would overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with _temporary_defaults(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the first output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read(self.tables[0].name)

    def read(self, table_name: str) -> DataFrame:
        """Read an output table. Raises ``LostOutputError`` if it is missing a batch committed in the checkpoint."""
        spark = self.stream.sparkSession
        table = {table.name: table for table in self.tables}[table_name]
        commits = (
            path.rpartition("/")[2]
            for path in files.glob_paths(spark, f"{self.folder}/checkpoint/commits/*")
        )
        last_batch_id = max(map(int, filter(str.isdigit, commits)), default=-1)
        if last_batch_id >= len(commit_journal(spark, f"{self.folder}/{table_name}")):
            raise LostOutputError(
                f"{self.folder}/{table_name} lacks batch {last_batch_id}"
            )
        df = table.read(spark, f"{self.folder}/{table_name}")
        return (
            table.derive(create_local_dataframe(spark, [], self.stream.schema))
            if df is None
            else df
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        def write_table(table: AppendTable | KeyedTable) -> None:
            table.write(table.derive(batch), f"{self.folder}/{table.name}", batch_id)

        if len(self.tables) == 1 and self.output_mode != "complete":
            return write_table(self.tables[0])
        # Persist the batch so that reading it again does not rerun its stateful operators.
        batch.persist()
        try:
            run_concurrently(
                batch.sparkSession,
                *(partial(write_table, table) for table in self.tables),
            )
        finally:
            batch.unpersist()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session, so a query can copy them at startup."""
    with _START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
