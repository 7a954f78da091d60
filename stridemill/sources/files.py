"""Small-file I/O and directory utilities for any file system that Spark supports."""

import bisect
import json
import uuid
from contextlib import closing
from dataclasses import dataclass

import pyarrow.fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if needed and return its fully qualified URI for use on any node."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def arrow_location(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI from :func:`make_folder` or :func:`glob_paths` to an Arrow file system and path for tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or uri.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )


def remove_job_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by the running job."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a JSON document, preserving full numeric precision."""
    content = json.dumps(document, indent=2, allow_nan=False).encode()
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> object:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@dataclass(frozen=True)
class Journal:
    """An append-only log of atomically written JSON files, numbered from 0.

    Supports a single writer at a time. An interrupted write never affects earlier entries.
    """

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        """Count the entries by exponential search to avoid listing a large directory."""
        upper_bound = 1
        while exists(self.spark, self._path(upper_bound)):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound),
            True,
            key=lambda number: not exists(self.spark, self._path(number)),
        )

    def latest(self) -> object | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        return (
            read_json(self.spark, self._path(count - 1))
            if (count := len(self))
            else None
        )

    def append(self, entry: object) -> None:
        """Append an entry by writing a hidden temporary file and renaming it to the next sequence number."""
        temp_path = f"{self.folder}/.{uuid.uuid4().hex}"
        final_path = self._path(len(self))
        write_json(self.spark, temp_path, entry)
        fs, hadoop_path = _resolve(self.spark, temp_path)
        if not fs.rename(hadoop_path, _resolve(self.spark, final_path)[1]):
            raise OSError(f"{final_path} could not be written")

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number}.json"
