"""Tests that the working memory of a neighbour search stays bounded as the query count grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from stridemill.operators.neighbours import join, stored
from stridemill.operators.neighbours.cells import Cells
from stridemill.operators.neighbours.index import PointIndex
from stridemill.operators.neighbours.shards import Shards


def test_peak_memory_grows_sublinearly_with_query_count():
    rng = np.random.default_rng(0)
    index = PointIndex(np.arange(4000), rng.normal(size=(4000, 16)), 20)
    peak_bytes = []
    for queries in (rng.normal(size=(n, 16)) for n in (5_000, 30_000)):
        tracemalloc.start()
        index.search(queries)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 2 * peak_bytes[0]


def test_max_size_task_merges_neighbours_with_bounded_memory_overhead(tmp_path):
    rng, k = np.random.default_rng(0), 20
    points = rng.normal(size=(1000, 4))
    queries = rng.normal(size=(join.MOST_QUERIES_PER_TASK, 4))
    path = stored.write_shard(
        [pa.record_batch({"id": range(1000), "_vector": points.tolist()})],
        str(tmp_path),
        4,
        k,
    )
    schema = StructType().add("distance", "double").add("id", "long")
    search = join._Search(
        k, 4, "query", schema, exclude_self=False, slack=0.0, summary=None
    )

    tracemalloc.start()
    neighbour_lists = search.across_shards(
        queries, Shards(Cells([], [], []), np.array([0, 1])), {0: path}
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    # Each neighbour takes 24 bytes: its distance, its id and the index of its attributes.
    assert peak_bytes < 3 * len(queries) * k * 24
    expected = PointIndex(np.arange(1000), points, k).search(queries)
    np.testing.assert_array_equal(neighbour_lists.flatten().field("id"), expected.rows)
