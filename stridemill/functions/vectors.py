"""Convert feature vectors between Spark columns and NumPy matrices, one Arrow batch at a time."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stridemill.functions.numeric import array_of, quoted


def vector(columns: Sequence[str]) -> Column:
    """Assemble the named columns, in order, into an array of doubles."""
    return F.expr(array_of(f"double({quoted(name)})" for name in columns))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array in which row ``i`` holds the next ``lengths[i]`` elements of ``values``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def map_vectors(
    vectors: Column,
    width: int,
    func: Callable[[np.ndarray], np.ndarray],
    return_type: str,
) -> Column:
    """Apply a vectorised function that maps a matrix of points to one scalar or array per point.

    Spark automatically broadcasts the function, including any captured model, when it is large enough.
    """

    @F.arrow_udf(return_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        result = func(to_matrix(batch, width))
        if result.ndim == 1:
            return pa.array(result)
        return list_array(np.full(len(result), result.shape[1]), result.ravel())

    return map_batch(vectors)


def map_points(
    columns: Sequence[str], func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply :func:`map_vectors` to points whose coordinates are stored in separate columns."""
    return map_vectors(vector(columns), len(columns), func, return_type)
