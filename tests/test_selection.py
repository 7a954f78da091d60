"""Tests for model selection across the runs of a hyperparameter sweep."""

import pytest

from stridemill.operators import ranking, selection
from stridemill.queries import tracking, tracking_sql
from tests.support import assert_same_table, collect_sorted_rows, run_sql

RUNS_WITH_K_GAPS = [
    ("KMeans", 2, 0.31, 900.0),
    ("KMeans", 3, 0.24, 800.0),
    ("KMeans", 5, 0.28, 500.0),
    ("KMeans", 7, 0.22, 450.0),
    ("BisectingKMeans", 5, 0.26, None),
    ("GaussianMixture", 5, 0.40, None),
]


def create_sweep_df(spark, runs):
    schema = "sweep_id int, run_id bigint, algo string, k int, silhouette double, wssse double"
    return spark.createDataFrame([(1, i, *run) for i, run in enumerate(runs)], schema)


def test_elbow_ignores_gaps_in_k_and_differs_from_best_silhouette(spark):
    runs_df = create_sweep_df(spark, RUNS_WITH_K_GAPS)
    assert collect_sorted_rows(
        selection.with_second_difference(runs_df).dropna(), "k", "bend"
    ) == [(3, -200.0), (5, 250.0)]
    assert collect_sorted_rows(selection.elbows(runs_df), "k") == [(5,)]
    assert collect_sorted_rows(selection.best_silhouettes(runs_df), "k") == [(2,)]
    assert collect_sorted_rows(
        selection.leaderboard(runs_df).where("is_best"), "rank_no", "k"
    ) == [(3, 5)]


@pytest.mark.parametrize(
    "runs, winner",
    [
        (
            [("KMeans", k, k / 10, 100.0 - k) for k in (5, 4, 3, 2)],
            ("KMeans", 3, "elbow"),
        ),
        (
            [
                ("KMeans", 4, 0.2, 0.0),
                ("KMeans", 3, 0.2, 5.0),
                ("KMeans", 2, 0.9, None),
            ],
            ("KMeans", 3, "kmeans_silhouette"),
        ),
        (
            [("GaussianMixture", 9, 0.5, None), ("kmeans", 2, 0.5, 1.0)],
            ("GaussianMixture", 9, "any_silhouette"),
        ),
    ],
)
def test_best_run_tie_breaking_and_fallbacks(spark, runs, winner):
    assert collect_sorted_rows(
        selection.best_runs(create_sweep_df(spark, runs)), "algo", "k", "chosen_by"
    ) == [winner]


@pytest.mark.parametrize(
    "algo, count",
    [(None, 6), ("", 6), ("kmeans", 4), ("KMEANS", 4), (" KMeans", 0), ("nope", 0)],
)
def test_filter_by_algorithm(spark, algo, count):
    runs_df = selection.filter_by_algorithm(
        create_sweep_df(spark, RUNS_WITH_K_GAPS), algo
    )
    assert (runs_df.count(), selection.best_runs(runs_df).count()) == (
        count,
        min(count, 1),
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (tracking.elbow_k, tracking_sql.ELBOWS),
        (tracking.best_run, tracking_sql.BEST_RUNS),
        (tracking.run_leaderboard, tracking_sql.LEADERBOARD),
        (tracking.metric_curves, tracking_sql.METRIC_CURVES),
    ],
    ids=["elbow", "best", "leaderboard", "curves"],
)
def test_sweeps_exceeding_window_limit_match_reference_sql(
    spark, data_dir, monkeypatch, configure, query, statement
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 0)
    assert_same_table(query(spark, data_dir).toArrow(), run_sql(data_dir, statement))
