"""Run NumPy kernels over Arrow batches of text with bounded memory usage."""

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.llm.corpus import shields_columns, text_or_empty

SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since each batch is buffered several times off-heap."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes total at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices bounded by the total size of their ``column`` values."""
    for batch in batches:
        for row_slice in split_ranges_by_size(
            get_value_lengths(batch[column]), max_size
        ):
            yield batch[row_slice]


def slice_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Like :func:`slice_batches`, but keep rows with equal keys together. Input must be sorted by the integer ``key``."""
    pending = []
    for batch in slice_batches(batches, column):
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def apply_arrow_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to size-bounded slices of a column. Only that column is sent to the Python worker."""

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in split_ranges_by_size(get_value_lengths(array), max_size):
                yield kernel(array[row_slice])
            _release_unused_memory()

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in downstream filters and field selections.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(column)


@shields_columns
def with_text_results(
    docs: DataFrame, kernel: Callable[[pa.Array], pa.StructArray], fields: str
) -> DataFrame:
    """Apply ``kernel`` to the text column and add or replace the columns defined by the ``fields`` schema."""
    result_df = docs.withColumn(
        "_result", apply_arrow_kernel(kernel, text_or_empty(), fields)
    )
    field_names = result_df.schema["_result"].dataType.names
    return result_df.withColumns(
        {name: F.col("_result")[name] for name in field_names}
    ).drop("_result")


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that computes and caches ``factory(*args)`` once per Python worker."""
    broadcast_cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast_cache.value
        if "built" not in cache:
            # Objects built by earlier jobs in this worker are kept alive by reference cycles.
            gc.collect()
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their boundary offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _release_unused_memory() -> None:
    """Release unused memory from the default and system Arrow pools.

    Workers live as long as their executor, and both allocators would otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
