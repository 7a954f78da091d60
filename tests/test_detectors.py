"""Test the isolation forest and local outlier factor (LOF) on worked examples and against brute force."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stridemill.errors import DataQualityError, IncompleteModelError
from stridemill.layout import CHANNELS
from stridemill.operators import lof
from stridemill.operators.isolation import NODE_SCHEMA, IsolationForest, fit_forest
from stridemill.operators.lof import LocalOutlierFactor
from stridemill.queries import detectors
from tests import brute_force
from tests.support import to_matrix, create_points_df, collect_sorted_rows


def column(df, name):
    return df.toArrow().sort_by("reading_id")[name].to_numpy()


def build_trees(nodes_df):
    trees = defaultdict(dict)
    for tree_id, node_no, *fields in nodes_df.collect():
        trees[tree_id][node_no] = tuple(fields)
    return trees


@pytest.fixture(scope="module")
def cloud():
    """Return Gaussian points with a block of duplicates, a constant column and an outlier in the last row."""
    points = np.vstack(
        [
            np.random.default_rng(0).normal(size=(400, 3)),
            np.full((200, 3), 0.5),
            [[9, -9, 9]],
        ]
    )
    return np.column_stack([points, np.ones(len(points))])


@pytest.fixture(scope="module")
def readings(data_dir):
    clean_table = brute_force.clean_table(data_dir)
    return clean_table["reading_id"].to_numpy(), brute_force.features(
        to_matrix(clean_table, CHANNELS)
    )


def test_lof_worked_example(spark):
    (sample_df, columns), (query_df, _) = create_points_df(
        spark, [0, 1, 3, 7]
    ), create_points_df(spark, [0.4, 7, 20])
    detector = LocalOutlierFactor(2, columns)
    model_df = detector.fit(sample_df)
    assert column(model_df, "k_distance").tolist() == [3, 2, 3, 6]
    assert column(model_df, "density") == pytest.approx([0.4, 1 / 3, 0.4, 0.2])
    assert column(detector.scorer(model_df)(query_df), "lof_score") == pytest.approx(
        [-11 / 12, -1.5, -4.5]
    )


@pytest.mark.parametrize("step", [3, 300], ids=["ample", "three points"])
def test_all_lof_scorers_match_brute_force(spark, cloud, step):
    (sample_df, columns), (query_df, _) = create_points_df(
        spark, cloud[::step]
    ), create_points_df(spark, cloud)
    broadcast_lof = LocalOutlierFactor(columns=columns)
    partitioned_lof = LocalOutlierFactor(columns=columns, broadcast_limit=0)
    for scorer in (
        broadcast_lof.scorer(broadcast_lof.fit(sample_df)),
        partitioned_lof.scorer(partitioned_lof.fit(sample_df)),
        partitioned_lof.fit_scorer(sample_df),
        broadcast_lof.stored_scorer(sample_df, "reading_id"),
    ):
        scored_df = scorer(query_df)
        assert scored_df.columns == [*query_df.columns, "lof_score"]
        expected = brute_force.lof_scores(cloud, cloud[::step])
        np.testing.assert_allclose(column(scored_df, "lof_score"), expected, rtol=1e-12)


def test_lof_rejects_sample_with_fewer_than_two_points(spark, cloud):
    sample_df, columns = create_points_df(spark, cloud)
    detector = LocalOutlierFactor(columns=columns)
    model_df = detector.fit(sample_df.limit(1))
    assert model_df.isEmpty()
    with pytest.raises(DataQualityError, match="at least two"):
        detector.scorer(model_df)
    with pytest.raises(DataQualityError, match="at least two"):
        detector.stored_scorer(sample_df.limit(1), "reading_id")


def test_distributed_lof_on_large_stored_sample_matches_brute_force(
    spark, cloud, monkeypatch
):
    monkeypatch.setattr(lof, "IN_PLACE_POINTS", 100)
    sample_df, columns = create_points_df(spark, cloud, id_column="point_id")
    query_df, _ = create_points_df(spark, cloud[::7] + 0.1)
    scored_df = LocalOutlierFactor(columns=columns).stored_scorer(sample_df)(query_df)
    np.testing.assert_allclose(
        column(scored_df, "lof_score"),
        brute_force.lof_scores(cloud[::7] + 0.1, cloud),
        rtol=1e-12,
    )


def test_lof_fit_matches_brute_force(spark, data_dir, readings):
    ids, points = readings
    model = detectors.lof_fit(spark, data_dir).toArrow().sort_by("reading_id")
    assert len(model) == pytest.approx(len(ids) / 10, abs=5 * np.sqrt(len(ids) / 10))
    expected = brute_force.lof_model(points[np.searchsorted(ids, model["reading_id"])])
    np.testing.assert_allclose(
        to_matrix(model, ["k_distance", "density"]).T, expected, rtol=1e-9
    )


def test_approximate_lof_scores_are_close_to_exact_scores(spark, data_dir, readings):
    _, points = readings
    scores_table = (
        detectors.lof_scores_approx(spark, data_dir).toArrow().sort_by("reading_id")
    )
    eval_slice = slice(None, None, 1 + len(points) // 10_000)
    approx_scores = scores_table["lof_score"].to_numpy()[eval_slice]
    exact_scores = brute_force.lof_scores(
        points[eval_slice], points[scores_table["in_sample"].to_numpy()]
    )
    assert (np.abs(approx_scores / exact_scores - 1) <= 0.05).mean() >= 0.98
    assert (
        approx_scores[exact_scores < np.quantile(exact_scores, 0.05)]
        <= np.quantile(approx_scores, 0.05)
    ).mean() >= 0.9


def test_root_only_tree_gives_neutral_score(spark):
    forest = IsolationForest.load(
        spark.createDataFrame([(5, 1, 0, 0.0, 256)], NODE_SCHEMA)
    )
    ((mean_path, score),) = collect_sorted_rows(
        forest.score(*create_points_df(spark, [1.0])), "mean_path", "iso_score"
    )
    assert (mean_path, score) == (pytest.approx(10.244771), -0.5)


def test_value_equal_to_split_goes_to_left_child(spark):
    nodes_df = spark.createDataFrame(
        [(0, 1, 1, 2.0, 3), (0, 2, 0, 0.0, 1), (0, 3, 0, 0.0, 2)], NODE_SCHEMA
    )
    scored_df = IsolationForest.load(nodes_df).score(
        *create_points_df(spark, [2.0, np.nextafter(2, 3)])
    )
    assert column(scored_df, "mean_path").tolist() == [1, 2]
    with pytest.raises(IncompleteModelError):
        IsolationForest.load(nodes_df.limit(0))


@pytest.mark.parametrize("rows_per_tree", [2, 64, 600])
def test_mean_path_lengths_match_brute_force_traversal(spark, cloud, rows_per_tree):
    df, columns = create_points_df(spark, cloud)
    nodes_df = fit_forest(df, columns, trees=30, rows_per_tree=rows_per_tree)
    mean_paths = column(IsolationForest.load(nodes_df).score(df, columns), "mean_path")
    expected_paths = [
        brute_force.path_lengths(tree, cloud) for tree in build_trees(nodes_df).values()
    ]
    np.testing.assert_allclose(mean_paths, np.mean(expected_paths, axis=0))
    assert rows_per_tree == 2 or mean_paths.argmin() == len(cloud) - 1
    assert nodes_df.where("feature_no = 4").isEmpty()


def test_forest_is_independent_of_input_partitioning(spark, cloud):
    df, columns = create_points_df(spark, cloud)
    assert collect_sorted_rows(
        fit_forest(df.repartition(5), columns, 10, 4)
    ) == collect_sorted_rows(fit_forest(df, columns, 10, 4))


def test_trees_sample_independently_from_full_table(spark, monkeypatch):
    def fake_grow_tree(tree_id, points, seed):
        constants = {
            name: np.ones(len(points), np.int32)
            for name in ("node_no", "feature_no", "n_rows")
        }
        return pa.table(
            {
                "tree_id": [tree_id] * len(points),
                "split_value": points[:, 0],
                **constants,
            }
        )

    monkeypatch.setattr("stridemill.operators.isolation._grow_tree", fake_grow_tree)
    sampled_df = fit_forest(
        spark.range(1_000_000).selectExpr("id AS reading_id", "id AS x"), ["x"], 100, 16
    )
    assert sampled_df.select("split_value").distinct().count() >= 1590


def test_identical_rows_and_empty_input_produce_no_splits(spark):
    df, columns = create_points_df(spark, np.ones((9, 2)))
    assert collect_sorted_rows(fit_forest(df, columns, trees=2)) == [
        (0, 1, 0, 0.0, 9),
        (1, 1, 0, 0.0, 9),
    ]
    assert fit_forest(df.limit(0), columns).isEmpty()


def test_fitted_forest_is_well_formed_and_scores_are_close_to_reference(
    spark, data_dir, readings
):
    _, points = readings
    trees = build_trees(detectors.isolation_forest_fit(spark, data_dir))
    assert sorted(trees) == list(range(200))
    for tree in trees.values():
        assert tree[1][2] == 256 and max(tree) < 512
        for node_no, (feature_no, split_value, n_rows) in tree.items():
            if feature_no:
                assert n_rows == tree[2 * node_no][2] + tree[2 * node_no + 1][2]
            else:
                assert n_rows >= 1 and split_value == 0 and 2 * node_no not in tree
    query_points = points[:: 1 + len(points) // 3000]
    mean_paths = np.mean(
        [brute_force.path_lengths(tree, query_points) for tree in trees.values()],
        axis=0,
    )
    score_diffs = -(
        2 ** (-mean_paths / brute_force.average_path_length(256))
    ) - brute_force.independent_forest_scores(query_points, points)
    assert (np.abs(score_diffs) <= 0.05).mean() >= 0.99
