"""Model selection over the runs of hyperparameter sweeps.

A runs table has ``run_id``, ``algo``, ``k``, ``silhouette`` and ``wssse``, and may contain any
number of sweeps, identified by the ``by`` columns. Ties go to the earliest logged run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridemill.functions.numeric import is_finite
from stridemill.operators.ranking import (
    first_per_group,
    fits_window,
    max_group_size,
    with_row_number,
)

KMEANS, BISECTING, MIXTURE = ALGORITHMS = (
    "KMeans",
    "BisectingKMeans",
    "GaussianMixture",
)
SWEEP_KEYS = ("sweep_id",)


def latest_runs(tracking_log: DataFrame, by: Sequence[str] = SWEEP_KEYS) -> DataFrame:
    """Drop failed runs and deduplicate the log, keeping the latest entry per sweep, algorithm and k."""
    valid_runs = tracking_log.where(
        f"algo IS NOT NULL AND k IS NOT NULL AND {is_finite('silhouette')}"
    )
    latest = first_per_group(
        valid_runs, [*by, "algo", "k"], [F.desc("logged_at"), F.desc("run_id")]
    )
    return latest.withColumn("wssse", F.expr(f"if({is_finite('wssse')}, wssse, NULL)"))


def filter_by_algorithm(runs: DataFrame, algo: str | None = None) -> DataFrame:
    """Filter runs by algorithm name (case-insensitive), or return all runs if none is given."""
    return runs.where(F.lower("algo") == F.lower(F.lit(algo))) if algo else runs


def _on_cost_curve() -> Column:
    return (F.col("algo") == KMEANS) & F.col("wssse").isNotNull()


def _logging_order(runs: DataFrame) -> list[str]:
    return ["logged_at", "run_id"] if "logged_at" in runs.columns else ["run_id"]


def with_second_difference(
    runs: DataFrame, by: Sequence[str] = SWEEP_KEYS, group_bound: int | None = None
) -> DataFrame:
    """Add ``bend``, the second difference of the k-means cost curve.

    The value is null at the endpoints and for runs not on the curve. Gaps in k are ignored.
    """
    group_bound = max_group_size(runs, by) if group_bound is None else group_bound
    if not fits_window(group_bound):
        return _with_partitioned_second_difference(runs, by, group_bound)
    window = Window.partitionBy(*by).orderBy(_on_cost_curve(), "k", "run_id")
    cost = F.when(_on_cost_curve(), F.col("wssse"))
    return runs.withColumn(
        "bend",
        F.round(F.lag(cost).over(window) - 2 * cost + F.lead(cost).over(window), 2),
    )


def _with_partitioned_second_difference(
    runs: DataFrame, by: Sequence[str], group_bound: int
) -> DataFrame:
    """Add ``bend`` for sweeps too large for one task, emulating lag/lead by exploding runs to adjacent positions."""
    curve_keys = [*by, "_on_curve"]
    marked = runs.withColumn("_on_curve", _on_cost_curve())
    numbered = with_row_number(
        marked, "_position", ["k", "run_id"], curve_keys, group_bound
    )
    shifts = F.when(F.col("_on_curve"), F.lit([-1, 0, 1])).otherwise(F.lit([0]))

    def get_shifted(shift: int, value: Column) -> Column:
        return F.first(F.when(F.col("_shift") == shift, value), ignorenulls=True)

    cost = F.col("wssse")
    return (
        numbered.withColumn("_shift", F.explode(shifts))
        .groupBy(*curve_keys, F.col("_position") + F.col("_shift"))
        .agg(
            get_shifted(0, F.struct(*runs.columns)).alias("_run"),
            F.round(
                get_shifted(1, cost) - 2 * get_shifted(0, cost) + get_shifted(-1, cost),
                2,
            ).alias("bend"),
        )
        .where("_run IS NOT NULL")
        .select(
            *by,
            *(
                F.col("_run")[name].alias(name)
                for name in runs.columns
                if name not in by
            ),
            "bend",
        )
    )


def elbows(
    runs: DataFrame, by: Sequence[str] = SWEEP_KEYS, group_bound: int | None = None
) -> DataFrame:
    """Return the run with the largest ``bend`` per sweep, breaking ties by lowest k.

    Sweeps with fewer than three k-means costs are omitted.
    """
    interior = with_second_difference(
        runs.where(_on_cost_curve()), by, group_bound
    ).where("bend IS NOT NULL")
    return first_per_group(interior, by, [F.desc("bend"), "k"])


def best_silhouettes(runs: DataFrame, by: Sequence[str] = SWEEP_KEYS) -> DataFrame:
    """Return the k-means run with the highest silhouette per sweep, breaking ties by lowest k."""
    return first_per_group(
        runs.where(F.col("algo") == KMEANS), by, [F.desc("silhouette"), "k"]
    )


def best_runs(
    runs: DataFrame, by: Sequence[str] = SWEEP_KEYS, group_bound: int | None = None
) -> DataFrame:
    """Return the best run per sweep, with the selection criterion in ``chosen_by``.

    Prefer the elbow, falling back to the best silhouette on the k-means cost curve and then to
    the best silhouette of any run.
    """
    reason = F.when(F.col("bend").isNotNull(), "elbow").when(
        _on_cost_curve(), "kmeans_silhouette"
    )
    selected_runs = first_per_group(
        with_second_difference(runs, by, group_bound), by, _best_run_order(runs)
    )
    return selected_runs.withColumn(
        "chosen_by", reason.otherwise("any_silhouette")
    ).drop("bend")


def mark_best(
    runs: DataFrame, by: Sequence[str] = SWEEP_KEYS, group_bound: int | None = None
) -> DataFrame:
    """Add ``is_best``, which flags the run selected by :func:`best_runs` in each sweep."""
    group_bound = max_group_size(runs, by) if group_bound is None else group_bound
    ranked = with_row_number(
        with_second_difference(runs, by, group_bound),
        "_choice",
        _best_run_order(runs),
        by,
        group_bound,
    )
    return ranked.withColumn("is_best", F.col("_choice") == 1).drop("bend", "_choice")


def _best_run_order(runs: DataFrame) -> list[Column | str]:
    return [
        F.desc_nulls_last("bend"),
        _on_cost_curve().desc(),
        F.when(F.col("bend").isNull(), F.col("silhouette")).desc(),
        F.when(_on_cost_curve(), F.col("k")),
        *_logging_order(runs),
    ]


def expand_by_algo_filter(runs: DataFrame, algo_filters: Sequence[str]) -> DataFrame:
    """Return one row per run and matching ``algo_filter`` (case-insensitive; ``""`` matches all runs)."""
    algo_filter = F.col("algo_filter")
    exploded = runs.withColumn("algo_filter", F.explode(F.lit(list(algo_filters))))
    return exploded.where(
        (algo_filter == "") | (F.lower("algo") == F.lower(algo_filter))
    )


def best_runs_per_filter(
    runs: DataFrame,
    algo_filters: Sequence[str],
    by: Sequence[str] = SWEEP_KEYS,
    group_bound: int | None = None,
) -> DataFrame:
    """Apply :func:`best_runs` for each ``algo_filter``, where ``""`` matches all runs."""
    return best_runs(
        expand_by_algo_filter(runs, algo_filters), [*by, "algo_filter"], group_bound
    )


def leaderboard(
    runs: DataFrame, by: Sequence[str] = SWEEP_KEYS, group_bound: int | None = None
) -> DataFrame:
    """Add ``rank_no`` by silhouette and ``is_best``, which flags the run selected by :func:`best_runs`."""
    group_bound = max_group_size(runs, by) if group_bound is None else group_bound
    order = [F.desc("silhouette"), *_logging_order(runs)]
    ranked = with_row_number(
        mark_best(runs, by, group_bound), "rank_no", order, by, group_bound
    )
    return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))


def curves(
    runs: DataFrame, by: Sequence[str] = SWEEP_KEYS, group_bound: int | None = None
) -> DataFrame:
    """Return the points of each algorithm's silhouette curve and the k-means cost curve, numbered by k."""
    points = (
        runs.withColumn("wssse", F.when(_on_cost_curve(), F.col("wssse")))
        .unpivot([*by, "algo", "k"], ["silhouette", "wssse"], "metric", "metric_value")
        .where("metric_value IS NOT NULL")
    )
    numbered = with_row_number(
        points, "point_no", ["k"], [*by, "algo", "metric"], group_bound
    )
    return numbered.select(
        *by, "algo", "metric", "k", F.col("point_no").cast("int"), "metric_value"
    )
