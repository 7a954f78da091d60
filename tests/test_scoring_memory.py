"""Tests that scoring against a large sample uses one low-memory Python worker per task. All readings are synthetic."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from stridemill.layout import FEATURES, READING_ID
from stridemill.operators.anomalies import Detectors
from stridemill.operators.isolation import IsolationForest, fit_forest
from stridemill.operators.lof import LocalOutlierFactor
from stridemill.operators.neighbours import Summary, join, stored
from stridemill.operators.neighbours.cells import Cells
from stridemill.operators.neighbours.index import PointIndex
from stridemill.operators.neighbours.shards import Shards
from tests import brute_force
from tests.support import get_physical_plan

NEIGHBOUR_SCHEMA = StructType().add("distance", "double").add("id", "long")


def test_each_scoring_stage_uses_one_python_worker(spark):
    points = np.random.default_rng(0).normal(size=(600, len(FEATURES)))
    df = spark.createDataFrame(
        pa.table({READING_ID: range(len(points)), **dict(zip(FEATURES, points.T))})
    )
    sample_df = df.where(f"{READING_ID} < 300")
    forest = IsolationForest.load(fit_forest(sample_df, trees=10))
    scored_df = Detectors(
        forest, LocalOutlierFactor(broadcast_limit=0).fit_scorer(sample_df)
    ).score(df)

    workers = [
        len(re.findall("EvalPython|InArrow", stage))
        for stage in get_physical_plan(scored_df).split("Exchange")
    ]
    assert workers[:2] == [1, 1] and sum(workers) == 2
    table = scored_df.toArrow().sort_by(READING_ID)
    assert table.column_names == [*df.columns, "lof_score", "iso_score"]
    assert table["iso_score"].equals(
        forest.score(df).toArrow().sort_by(READING_ID)["iso_score"]
    )
    np.testing.assert_allclose(
        table["lof_score"], brute_force.lof_scores(points, points[:300]), rtol=1e-12
    )


def test_max_size_task_aggregates_without_materializing_all_neighbours(tmp_path):
    rng = np.random.default_rng(0)
    k = 20
    memory_samples = []
    points = rng.normal(size=(1000, 4))
    queries = rng.normal(size=(join.MOST_QUERIES_PER_TASK, 4))
    a, b = rng.random((2, len(points)))
    batch = pa.record_batch(
        {"id": range(len(points)), "a": a, "b": b, "_vector": points.tolist()}
    )
    path = stored.write_shard([batch], str(tmp_path), 4, k)
    arrow_baseline = pa.total_allocated_bytes()

    def sum_products(neighbours):
        memory_samples.append(
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_baseline
        )
        return (neighbours["a"] * neighbours["b"]).sum(axis=1)

    schema = StructType([*NEIGHBOUR_SCHEMA]).add("a", "double").add("b", "double")
    search = join._Search(
        k,
        4,
        "query",
        schema,
        exclude_self=False,
        slack=0.0,
        summary=Summary("total", sum_products),
    )
    tracemalloc.start()
    totals = search.across_shards(
        queries, Shards(Cells([], [], []), np.array([0, 1])), {0: path}
    )
    tracemalloc.stop()

    assert 0 < max(memory_samples, default=0) < len(queries) * k * 8 * len(schema)
    expected = PointIndex(np.arange(len(points)), points, k).search(queries)
    np.testing.assert_array_equal(
        totals, (a * b)[expected.rows].reshape(-1, k).sum(axis=1)
    )


def test_top_k_merge_is_exact_when_later_shards_have_closer_neighbours(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(join, "QUERIES_PER_PASS", 2)
    rng, k, n_shards = np.random.default_rng(0), 3, 30
    points = rng.integers(-9, 10, (600, 2)).astype(float)
    ids_by_norm_desc = np.argsort(-np.square(points).sum(axis=1))
    query_ids = ids_by_norm_desc[-5:]
    batches = (
        pa.record_batch({"id": ids, "_vector": points[ids].tolist()})
        for ids in np.split(ids_by_norm_desc, n_shards)
    )
    paths = {
        shard: stored.write_shard([batch], str(tmp_path), 2, k + 1)
        for shard, batch in enumerate(batches)
    }
    search = join._Search(
        k, 2, "query", NEIGHBOUR_SCHEMA, exclude_self=True, slack=0.0, summary=None
    )

    shards = Shards(Cells([], [], []), np.array([0, n_shards]))
    actual = search.across_shards(
        points[query_ids], shards, paths, pa.chunked_array([query_ids])
    )

    nearest_ids, _ = brute_force.nearest(points[query_ids], points, k + 1)
    expected = [
        [i for i in ids if i != query_id][:k]
        for query_id, ids in zip(query_ids, nearest_ids.tolist())
    ]
    assert [
        [neighbour["id"] for neighbour in neighbours]
        for neighbours in actual.to_pylist()
    ] == expected
