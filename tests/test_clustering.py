"""Test clustering operators on synthetic clusters and against brute-force references."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from stridemill.errors import DataQualityError
from stridemill.operators.clustering.assignment import (
    with_nearest_centre,
    within_cluster_cost,
)
from stridemill.operators.clustering.sweep import (
    SweepSettings,
    select_best_run,
    runs_table,
    sweep,
)
from tests import brute_force
from tests.support import create_points_df, collect_sorted_rows


@pytest.fixture(scope="module")
def planted():
    """Return points and labels for three clusters at the vertices of a triangle; the third has identical points."""
    labels = np.arange(900) % 3
    noise = np.random.default_rng(0).normal(0, 0.04, (900, 3)) * (labels < 2)[:, None]
    return np.eye(3)[labels] + noise, labels


@pytest.fixture(scope="module")
def runs(spark, planted):
    df, columns = create_points_df(spark, planted[0])
    return sweep(df, SweepSettings(ks=range(2, 7)), columns)


def create_clustered_df(spark, values, labels):
    return spark.createDataFrame(
        list(zip(map(float, values), labels)), "x double, cluster_id bigint"
    )


@pytest.mark.parametrize("rule", ["elbow", "silhouette"])
def test_selects_true_cluster_count(spark, runs, rule):
    best_run = runs[select_best_run(runs_table(spark, runs), rule)]
    assert (best_run.algo, best_run.k) == ("KMeans", 3)


def test_sampled_sweep_fits_on_sample_and_uses_euclidean_silhouette(spark, planted):
    points, labels = planted
    df, columns = create_points_df(spark, points)
    for run in sweep(
        df,
        SweepSettings(ks=[3], kmeans_starts=2, train_rows=200, eval_rows=900),
        columns,
    ):
        assert run.fit.sizes.sum() == pytest.approx(200)
        assert run.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=1e-7
        )


def test_fewer_distinct_points_than_clusters(spark):
    df, columns = create_points_df(spark, [[0.1, 0.7]] * 50 + [[0.9, 0.3]])
    for run in sweep(df, SweepSettings(ks=[4]), columns):
        assert sorted(run.fit.sizes.round())[-2:] == [1, 50]
        assert run.silhouette == pytest.approx(50 / 51)
    for run in sweep(df.where("x0 < 0.5"), SweepSettings(ks=[2]), columns):
        assert run.silhouette is None and (run.fit.cost or 0) < 1e-9


def test_sweep_rejects_empty_input(spark):
    df, columns = create_points_df(spark, [1.0])
    with pytest.raises(DataQualityError, match="no readings"):
        sweep(df.limit(0), columns=columns)


def test_ties_resolve_to_lowest_cluster_id_and_exact_match_has_zero_cost(spark):
    df, columns = create_points_df(spark, [1, 2])
    assigned_df = with_nearest_centre(df, {7: [2.0], -3: [0.0]}, columns)
    assert collect_sorted_rows(within_cluster_cost(assigned_df)) == [
        (-3, 1, 1.0, 1.0),
        (7, 1, 0.0, 1.0),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"ks": [1]},
        {"ks": []},
        {"algorithms": ["kmeans"]},
        {"kmeans_starts": 0},
        {"choose_by": "luck"},
    ],
)
def test_rejects_invalid_sweep_settings(settings):
    with pytest.raises(ValueError):
        SweepSettings(**settings)
