"""Indexed shards stored as Arrow files in shared storage. Tasks read only the leaves they need."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from stridemill.functions.vectors import to_matrix
from stridemill.operators.neighbours.cells import Cells
from stridemill.operators.neighbours.index import (
    Leaf,
    PointIndex,
    limit_duplicate_indices,
    split_into_leaves,
)
from stridemill.sources.files import arrow_location

# A task drops excess duplicates each time it has buffered this many new points.
COMPACTION_INTERVAL_ROWS = 400_000


def write_shard(
    batches: Iterable[pa.RecordBatch], output_dir: str, width: int, k: int
) -> str:
    """Index points (``id``, ``_vector`` and any other columns) into a new file with one batch per leaf; return its URI.

    Each task attempt writes a separate file.
    """
    points = _compact_batches(batches, width, k)
    cells, rows_by_leaf = split_into_leaves(
        tie_break_keys(points["id"]), to_matrix(points["_vector"], width), k
    )
    layout = json.dumps(
        [cells.axis.tolist(), cells.cut.tolist(), cells.children.tolist()]
    )
    schema = points.schema.with_metadata({"cells": layout, "points": str(len(points))})
    file_system, path = arrow_location(uri := f"{output_dir}/{uuid.uuid4().hex}.arrow")
    with file_system.open_output_stream(path) as stream, pa.ipc.new_file(
        stream, schema
    ) as writer:
        for rows in rows_by_leaf.values():
            writer.write_batch(points.take(rows))
    return uri


@contextmanager
def open_shard(uri: str, width: int, k: int) -> Iterator["StoredIndex"]:
    """Open an index written by :func:`write_shard`. It is valid only inside the ``with`` block."""
    file_system, path = arrow_location(uri)
    with file_system.open_input_file(path) as source:
        yield StoredIndex(
            pa.ipc.open_file(source, options=pa.ipc.IpcReadOptions(use_threads=False)),
            width,
            k,
        )


class StoredIndex(PointIndex):
    """An index that lazily loads each leaf on first access. Rows are numbered in load order."""

    def __init__(self, reader: pa.ipc.RecordBatchFileReader, width: int, k: int):
        n_points = int(reader.schema.metadata[b"points"])
        self.k = k
        self._ids = np.empty(n_points, np.int64)
        self._points = np.empty((n_points, width))
        self._cells = Cells(*json.loads(reader.schema.metadata[b"cells"]))
        self._leaves = {}
        self._reader = reader
        self._attributes = []
        self._n_read = 0

    def attributes(self, rows: np.ndarray) -> pa.RecordBatch:
        """Return the id and other non-vector columns of the matched rows."""
        return pa.concat_batches(self._attributes).take(rows)

    def _leaf(self, cell: int) -> Leaf:
        if cell not in self._leaves:
            batch = self._reader.get_batch(cell)
            rows = slice(self._n_read, self._n_read + len(batch))
            self._ids[rows] = tie_break_keys(batch["id"])
            self._points[rows] = to_matrix(batch["_vector"], self._points.shape[1])
            self._leaves[cell] = Leaf(
                np.arange(rows.start, rows.stop), self._points[rows]
            )
            self._attributes.append(batch.drop_columns("_vector"))
            self._n_read = rows.stop
        return self._leaves[cell]


def tie_break_keys(ids: pa.Array) -> np.ndarray:
    """Convert ids to integer sort keys for breaking ties. Nulls sort last."""
    return (ids.fill_null(np.iinfo(np.int64).max) if ids.null_count else ids).to_numpy()


def _compact_batches(
    batches: Iterable[pa.RecordBatch], width: int, k: int
) -> pa.RecordBatch:
    """Concatenate batches, periodically dropping excess duplicates so that repeated points cannot exhaust memory."""
    buffered, n_new = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_new := n_new + len(batch)) >= COMPACTION_INTERVAL_ROWS:
            buffered = [drop_excess_duplicates(pa.concat_batches(buffered), width, k)]
            n_new = 0
    return pa.concat_batches(buffered)


def drop_excess_duplicates(
    points: pa.RecordBatch, width: int, k: int
) -> pa.RecordBatch:
    """Keep only the k rows with the lowest ids for each distinct vector."""
    return points.take(
        limit_duplicate_indices(
            tie_break_keys(points["id"]), to_matrix(points["_vector"], width), k
        )
    )
