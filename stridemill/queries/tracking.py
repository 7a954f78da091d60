"""Queries on the experiment tracking log of past sweeps. Failed runs are excluded and repeated runs deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from stridemill.operators import selection
from stridemill.operators.ranking import max_group_size
from stridemill.sources.tables import read_table

_RUN_COLUMNS = ("algo", "k", "silhouette", "wssse")


def _read_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.latest_runs(read_table(spark, data_dir, "sweep_runs"))


def _sweep_size_bound(spark: SparkSession, data_dir: str) -> int:
    """Return an upper bound on the number of runs per sweep, scanning only one column of the log."""
    return max_group_size(
        read_table(spark, data_dir, "sweep_runs"), selection.SWEEP_KEYS
    )


def filter_runs(spark: SparkSession, data_dir: str, algo: str = "KMEANS") -> DataFrame:
    """Filter runs by algorithm name (case-insensitive)."""
    return selection.filter_by_algorithm(
        _read_latest_runs(spark, data_dir), algo
    ).select("run_id", "sweep_id", *_RUN_COLUMNS)


def elbow_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k for each sweep by applying the elbow method to its k-means cost curve."""
    elbows = selection.elbows(
        _read_latest_runs(spark, data_dir),
        group_bound=_sweep_size_bound(spark, data_dir),
    )
    return elbows.select("sweep_id", "k", "wssse", "silhouette", "bend")


def best_silhouette_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k for each sweep by the highest k-means silhouette score."""
    return selection.best_silhouettes(_read_latest_runs(spark, data_dir)).select(
        "sweep_id", "run_id", "k", "silhouette", "wssse"
    )


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each sweep's best run, overall and per algorithm, by the elbow method, falling back to silhouette."""
    filters = ["", *(algo.lower() for algo in selection.ALGORITHMS)]
    best = selection.best_runs_per_filter(
        _read_latest_runs(spark, data_dir),
        filters,
        group_bound=_sweep_size_bound(spark, data_dir),
    )
    return best.select("sweep_id", "algo_filter", "run_id", *_RUN_COLUMNS, "chosen_by")


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each sweep's runs by silhouette score and flag the selected run, which may not rank first."""
    ranked = selection.leaderboard(
        _read_latest_runs(spark, data_dir),
        group_bound=_sweep_size_bound(spark, data_dir),
    )
    return ranked.select("sweep_id", "rank_no", "run_id", *_RUN_COLUMNS, "is_best")


def metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's silhouette curves and k-means cost curve in long format, one row per point."""
    return selection.curves(
        _read_latest_runs(spark, data_dir),
        group_bound=_sweep_size_bound(spark, data_dir),
    )
