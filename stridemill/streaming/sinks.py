"""Parquet streaming sinks with exactly-once semantics.

Each micro-batch is written to a directory named after its batch id and committed by an entry in the
table's journal. When Spark replays a batch after a failure, uncommitted output is overwritten and
committed output is left unchanged. ``derive`` transforms a micro-batch into the table's rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.errors import LostOutputError
from stridemill.frames import table_writer
from stridemill.operators.ranking import first_per_group
from stridemill.sources import files


def _identity(batch: DataFrame) -> DataFrame:
    return batch


def commit_journal(spark: SparkSession, path: str) -> files.Journal:
    """Return the commit journal of the table at ``path``; entry ``n`` commits batch ``n``."""
    return files.Journal(spark, f"{path}/_commits")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    name: str
    derive: Callable[[DataFrame], DataFrame] = _identity

    def write(self, df: DataFrame, path: str, batch_id: int) -> None:
        """Append the rows of a micro-batch."""
        if not _is_replay(df, path, batch_id):
            table_writer(df).mode("overwrite").parquet(f"{path}/batch={batch_id}")
            commit_journal(df.sparkSession, path).append(f"batch={batch_id}")

    def read(self, spark: SparkSession, path: str) -> DataFrame | None:
        """Return the rows of all committed batches, or ``None`` if there are no commits."""
        batch_dirs = [
            f"batch={batch_id}" for batch_id in range(len(commit_journal(spark, path)))
        ]
        return _read_parts(spark, path, batch_dirs) if batch_dirs else None


@dataclass(frozen=True)
class KeyedTable:
    """An upsert table with one current row per ``key``.

    Each batch writes only its changed rows, and its journal entry lists the table's active directories.
    These are compacted into a snapshot every ``snapshot_every`` batches. The running job then deletes
    the directories it wrote before the previous snapshot, which readers no longer need. Obsolete
    directories from earlier runs are never listed or read again, and are left to a retention policy.
    """

    name: str
    key: Sequence[str]
    derive: Callable[[DataFrame], DataFrame] = _identity
    snapshot_every: int = 20
    _made: set[tuple[str, str]] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def write(self, df: DataFrame, path: str, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        if _is_replay(df, path, batch_id):
            return
        spark = df.sparkSession
        prev_dirs = commit_journal(spark, path).latest() or []
        if 0 < len(prev_dirs) < self.snapshot_every:
            active_dirs = [*prev_dirs, f"changes-{batch_id}"]
        else:
            active_dirs = [f"snapshot-{batch_id}"]
            df = self._latest(
                [*(_read_parts(spark, path, [subdir]) for subdir in prev_dirs), df]
            )
        table_writer(df).mode("overwrite").parquet(f"{path}/{active_dirs[-1]}")
        commit_journal(spark, path).append(active_dirs)
        if len(active_dirs) == 1:
            for stale_dir in [
                subdir
                for root, subdir in self._made
                if root == path and subdir not in prev_dirs
            ]:
                files.remove_job_folder(spark, f"{path}/{stale_dir}")
                self._made.remove((path, stale_dir))
        self._made.add((path, active_dirs[-1]))

    def read(self, spark: SparkSession, path: str) -> DataFrame | None:
        """Return the latest committed row for each key, or ``None`` if there are no commits."""
        active_dirs = commit_journal(spark, path).latest()
        return (
            self._latest([_read_parts(spark, path, [subdir]) for subdir in active_dirs])
            if active_dirs
            else None
        )

    def _latest(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        versions = [
            df.withColumn("_version", F.lit(version)) for version, df in enumerate(dfs)
        ]
        return first_per_group(
            reduce(DataFrame.unionByName, versions), self.key, [F.desc("_version")]
        ).drop("_version")


def _is_replay(df: DataFrame, path: str, batch_id: int) -> bool:
    """Return whether the batch is already committed. If so, it is still evaluated to restore the streaming state."""
    n_committed = len(commit_journal(df.sparkSession, path))
    if n_committed < batch_id:
        raise LostOutputError(f"{path} lacks batch {n_committed}")
    if n_committed > batch_id:
        df.write.format("noop").mode("append").save()
    return n_committed > batch_id


def _read_parts(spark: SparkSession, path: str, subdirs: Sequence[str]) -> DataFrame:
    try:
        return spark.read.parquet(*(f"{path}/{subdir}" for subdir in subdirs))
    except AnalysisException as exc:
        raise LostOutputError(f"a committed batch of {path} cannot be read") from exc
