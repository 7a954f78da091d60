"""Test nearest-neighbour search against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from stridemill.functions.vectors import vector
from stridemill.layout import CHANNELS
from stridemill.operators.neighbours import (
    index,
    join,
    knn_join,
    shards,
    with_neighbours,
)
from stridemill.queries import detectors
from tests import brute_force
from tests.support import (
    to_matrix,
    get_physical_plan,
    create_points_df,
    collect_sorted_rows,
)

JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [0, 10**6], ids=["partitioned", "broadcast"]
)

COORDINATES = st.one_of(
    st.integers(-2, 2).map(float), st.floats(-1e3, 1e3), st.floats(-1e150, 1e150)
)


def point_sets(min_points):
    return arrays(
        float, st.tuples(st.integers(min_points, 60), st.just(3)), elements=COORDINATES
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(point_sets(0), point_sets(1), st.integers(1, 7))
def test_point_index_matches_brute_force(points, queries, k):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(index, "LEAF_POINTS", 4)
        matches = index.PointIndex(np.arange(len(points)), points, k).search(queries)
    expected_indices, expected_distances = brute_force.nearest(queries, points, k)
    assert matches.rows.tolist() == expected_indices.ravel().tolist()
    assert matches.distances.tolist() == expected_distances.ravel().tolist()


@pytest.fixture(scope="module")
def cloud():
    """Return equal numbers of identical points, grid points with many ties and Gaussian points, plus two outliers."""
    rng = np.random.default_rng(2)
    parts = [
        np.full((700, 4), 0.3),
        rng.integers(-2, 3, (700, 4)),
        rng.normal(size=(700, 4)),
        np.eye(2, 4) * 1e9,
    ]
    return rng.permutation(np.vstack(parts))


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Bounds so low that the layout has two levels, cells have several shards and busy shards several replicas."""
    monkeypatch.setattr(shards, "LARGEST_SHARD", 60)
    monkeypatch.setattr(shards, "LARGEST_SAMPLE", 150)
    monkeypatch.setattr(shards, "SAMPLED_PER_CELL", 60)
    monkeypatch.setattr(shards, "MOST_CELLS", 20)
    monkeypatch.setattr(join, "MOST_QUERIES_PER_TASK", 600)
    monkeypatch.setattr(join, "MOST_PARTITIONS", 7)


def assert_equals_brute_force(result_df, queries, points, k, exclude_self=False):
    table = result_df.toArrow().sort_by(
        [("reading_id", "ascending"), ("rank_no", "ascending")]
    )
    expected_indices, expected_distances = brute_force.nearest(
        queries, points, k, exclude_self
    )
    assert table["rank_no"].to_pylist() == list(
        range(1, expected_indices.shape[1] + 1)
    ) * len(queries)
    assert table["neighbor_id"].to_pylist() == expected_indices.ravel().tolist()
    assert table["distance"].to_pylist() == expected_distances.ravel().tolist()


def test_shard_plan_partitions_regions_into_cells_and_shards(spark, cloud, tiny_tasks):
    df, columns = create_points_df(spark, cloud, id_column="id")
    plan = shards.Shards.plan(
        df.withColumn("_vector", vector(columns)), 4, len(cloud), 9
    )
    assert 4 < len(plan.cells) <= 20 and plan.first[-1] > len(plan.cells)
    assert np.bincount(plan.cells.locate(np.unique(cloud, axis=0))).min() >= 9


@JOIN_STRATEGIES
@pytest.mark.parametrize("exclude_self", [False, True])
def test_self_join_matches_brute_force(spark, cloud, tiny_tasks, limit, exclude_self):
    df, columns = create_points_df(spark, cloud)
    result_df = knn_join(
        df,
        df.repartition(3),
        9,
        columns,
        exclude_self=exclude_self,
        broadcast_limit=limit,
    )
    assert_equals_brute_force(result_df, cloud, cloud, 9, exclude_self)


@JOIN_STRATEGIES
def test_distant_queries_match_brute_force(spark, cloud, tiny_tasks, limit):
    queries = (
        np.random.default_rng(4).normal(size=(200, 4))
        * np.logspace(-1, 30, 200)[:, None]
    )
    (query_df, columns), (points_df, _) = create_points_df(
        spark, queries
    ), create_points_df(spark, cloud)
    assert_equals_brute_force(
        knn_join(query_df, points_df, 20, columns, broadcast_limit=limit),
        queries,
        cloud,
        20,
    )


@JOIN_STRATEGIES
@pytest.mark.parametrize("n_queries, n_points", [(5, 3), (5, 1), (5, 0), (0, 5)])
def test_join_handles_inputs_with_fewer_than_k_rows(
    spark, cloud, limit, n_queries, n_points
):
    df, columns = create_points_df(spark, cloud[:5])
    query_df, points_df = (df.where(f"reading_id < {n}") for n in (n_queries, n_points))
    result_df = knn_join(query_df, points_df, 20, columns, broadcast_limit=limit)
    assert_equals_brute_force(result_df, cloud[:n_queries], cloud[:n_points], 20)


@JOIN_STRATEGIES
def test_join_preserves_columns_from_both_sides(spark, limit):
    query_rows = [(-7, 0.1, "a", [1]), (2**62, 4.0, None, None)]
    query_df = spark.createDataFrame(
        query_rows, "q bigint, x double, s string, l array<int>"
    )
    points_df = spark.createDataFrame(
        [(1, 0.0, "near"), (2, 5.0, None)], "p int, x double, note string"
    )
    options = {
        "query_id": "q",
        "point_id": "p",
        "carry": ["note"],
        "broadcast_limit": limit,
    }
    result_df = with_neighbours(query_df, points_df, 1, ["x"], **options)
    assert collect_sorted_rows(result_df) == [
        (-7, 0.1, "a", [1], [(0.1, 1, "near")]),
        (2**62, 4.0, None, None, [(1.0, 2, None)]),
    ]


@pytest.mark.parametrize(
    "largest_shard", [1500, 10**6], ids=["several shards", "one shard"]
)
def test_approximate_neighbours_are_independent_of_parallelism_and_join_strategy(
    spark, monkeypatch, largest_shard
):
    monkeypatch.setattr(shards, "LARGEST_SHARD", largest_shard)
    points = np.random.default_rng(5).normal(size=(5000, 6))
    (df, columns), results = create_points_df(spark, points), []
    for parallelism, limit in ((2, 0), (7, 10**6)):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        result_df = knn_join(
            df.where("reading_id < 900"),
            df,
            5,
            columns,
            slack=4.0,
            broadcast_limit=limit,
        )
        results.append(collect_sorted_rows(result_df))
    assert results[0] == results[1]
    assert [row[2] for row in results[0]] != brute_force.nearest(
        points[:900], points, 5
    )[0].ravel().tolist()


def test_broadcast_join_evaluates_search_udf_once(spark, cloud):
    df, columns = create_points_df(spark, cloud)
    assert get_physical_plan(knn_join(df, df, 3, columns)).count("ArrowEvalPython") == 1


def test_approximate_knn_graph_has_high_recall(spark, data_dir):
    clean_table = brute_force.clean_table(data_dir)
    fences = brute_force.stored_limits(data_dir, "model_fences", CHANNELS)
    points = brute_force.features(to_matrix(clean_table, CHANNELS), fences)
    graph = detectors.knn_graph_approx(spark, data_dir).toArrow()
    graph = graph.sort_by([("reading_id", "ascending"), ("rank_no", "ascending")])
    neighbour_indices = np.searchsorted(
        clean_table["reading_id"], graph["neighbor_id"]
    ).reshape(len(points), 20)
    distances = graph["distance"].to_numpy().reshape(neighbour_indices.shape)

    assert (neighbour_indices != np.arange(len(points))[:, None]).all()
    assert np.diff(np.sort(neighbour_indices)).all() and (np.diff(distances) >= 0).all()
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(points[neighbour_indices] - points[:, None], axis=2),
        rtol=1e-12,
    )
    eval_slice = slice(None, None, len(points) // 500)
    _, exact_distances = brute_force.nearest(points[eval_slice], points, 21)
    assert (distances[eval_slice] <= exact_distances[:, -1:] + 1e-12).mean() >= 0.95
