"""Compare clustering algorithms over a range of cluster counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.frames import create_local_dataframe
from stridemill.layout import READING_ID, SCALED_FEATURES, SEED
from stridemill.operators.clustering.bisecting import bisecting_steps
from stridemill.operators.clustering.kmeans import draw_candidates, kmeans_steps
from stridemill.operators.clustering.mixture import mixture_steps
from stridemill.operators.clustering.models import Fit, labels
from stridemill.operators.clustering.scans import BLOCK_ROWS, PointBlocks, cached_points
from stridemill.operators.clustering.silhouette import (
    euclidean_silhouettes,
    squared_silhouette_steps,
)
from stridemill.operators.sampling import sample_n
from stridemill.operators.selection import (
    ALGORITHMS,
    BISECTING,
    KMEANS,
    MIXTURE,
    best_runs,
    best_silhouettes,
    filter_by_algorithm,
)

RUN_SCHEMA = (
    "run_id bigint, algo string, k int, seed bigint, iterations int, "
    "silhouette double, wssse double, centres array<array<double>>"
)


@dataclass(frozen=True)
class SweepSettings:
    """Training and evaluation settings for a hyperparameter sweep.

    By default, models are fitted on all rows and scored by the squared Euclidean silhouette. Set
    ``train_rows`` to fit on a sample of that size, and ``eval_rows`` to score by the Euclidean silhouette
    on a separate sample. ``choose_by`` is ``"elbow"`` or ``"silhouette"``.
    """

    algorithms: Sequence[str] = ALGORITHMS
    ks: Sequence[int] = tuple(range(2, 16))
    kmeans_starts: int = 1
    kmeans_iterations: int = 20
    mixture_iterations: int = 100
    train_rows: int | None = None
    eval_rows: int | None = None
    choose_by: str = "elbow"
    seed: int = SEED

    def __post_init__(self):
        if unknown := set(self.algorithms) - set(ALGORITHMS):
            raise ValueError(f"unknown algorithms: {sorted(unknown)}")
        if not self.ks or min(self.ks) < 2:
            raise ValueError("a sweep needs cluster counts of 2 or more")
        if min(self.kmeans_starts, self.kmeans_iterations, self.mixture_iterations) < 1:
            raise ValueError("a fit needs at least one start and one iteration")
        if self.choose_by not in ("elbow", "silhouette"):
            raise ValueError("choose_by must be 'elbow' or 'silhouette'")


@dataclass(frozen=True)
class Run:
    """A fitted and scored model from a sweep."""

    algo: str
    k: int
    seed: int
    fit: Fit
    silhouette: float | None


def sweep(
    df: DataFrame,
    settings: SweepSettings = SweepSettings(),
    columns: Sequence[str] = SCALED_FEATURES,
    id_column: str = READING_ID,
) -> list[Run]:
    """Fit and score every algorithm for every k. Data scans are shared across all models."""

    def sample_rows(size: int | None, sample_name: str) -> DataFrame:
        if size is None:
            return df
        num_partitions = min(
            math.ceil(size / BLOCK_ROWS),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return sample_n(df, size, sample_name, id_column, settings.seed).repartition(
            num_partitions, id_column
        )

    with cached_points(
        sample_rows(settings.train_rows, "train"), columns, id_column, settings.seed
    ) as points:
        fits = _fit_models(points, settings)
        models = [fit.model for fit in fits.values()]
        if settings.eval_rows is None:
            silhouettes = points.run(map(squared_silhouette_steps, models))
        else:
            silhouettes = euclidean_silhouettes(
                sample_rows(settings.eval_rows, "eval"),
                labels(models, columns),
                columns,
            )
    scored_fits = zip(fits.items(), silhouettes, strict=True)
    return [
        Run(algo, k, settings.seed, fit, silhouette)
        for ((algo, k), fit), silhouette in scored_fits
    ]


def _fit_models(
    points: PointBlocks, settings: SweepSettings
) -> dict[tuple[str, int], Fit]:
    kmeans_ks, bisecting_ks, mixture_ks = (
        settings.ks if algo in settings.algorithms else () for algo in ALGORITHMS
    )
    first_candidates, *other_candidates = draw_candidates(
        points, max(settings.ks), settings.kmeans_starts, settings.seed
    )
    initial_centres, previous_centres = {}, None
    for k in sorted(settings.ks):
        previous_centres = first_candidates.centres(k, previous_centres)
        initial_centres[k] = [
            previous_centres,
            *(candidates.centres(k) for candidates in other_candidates),
        ]
    bisecting_fits, mixture_fits, *kmeans_fits = points.run(
        [
            bisecting_steps(max(bisecting_ks, default=1), points.width),
            mixture_steps(
                {k: initial_centres[k][0] for k in mixture_ks},
                points.width,
                settings.mixture_iterations,
            ),
            *(
                kmeans_steps(centres, settings.kmeans_iterations)
                for k in kmeans_ks
                for centres in initial_centres[k]
            ),
        ]
    )
    best_kmeans_fits = (
        min(fits, key=lambda fit: fit.cost)
        for fits in batched(kmeans_fits, settings.kmeans_starts)
    )
    return {
        **{(KMEANS, k): fit for k, fit in zip(kmeans_ks, best_kmeans_fits)},
        **{(BISECTING, k): bisecting_fits[:k][-1] for k in bisecting_ks},
        **{(MIXTURE, k): fit for k, fit in mixture_fits.items()},
    }


def runs_table(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Build a DataFrame of each run's parameters and unrounded metrics. ``run_id`` is its index in ``runs``."""
    records = (
        (
            i,
            run.algo,
            run.k,
            run.seed,
            run.fit.iterations,
            run.silhouette,
            run.fit.cost,
            run.fit.model.centres.tolist(),
        )
        for i, run in enumerate(runs)
    )
    return create_local_dataframe(spark, records, RUN_SCHEMA)


def round_metrics(runs: DataFrame) -> DataFrame:
    """Round ``silhouette`` to four decimal places and ``wssse`` to two."""
    return runs.withColumns(
        {"silhouette": F.round("silhouette", 4), "wssse": F.round("wssse", 2)}
    )


def select_best_run(runs: DataFrame, choose_by: str = "elbow") -> int:
    """Return the id of a single sweep's best k-means run, by the elbow method on rounded costs or by silhouette.

    The other algorithms are fitted for comparison only.
    """
    candidates = filter_by_algorithm(runs, KMEANS).select(
        "run_id", "algo", "k", "silhouette", "wssse", F.lit(0).alias("sweep_id")
    )
    best_df = (
        best_runs(round_metrics(candidates))
        if choose_by == "elbow"
        else best_silhouettes(candidates)
    )
    if (best_run := best_df.first()) is None:
        raise ValueError("the sweep has no k-means run to choose")
    return best_run["run_id"]
