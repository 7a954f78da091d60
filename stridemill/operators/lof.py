"""Local outlier factor (Breunig, Kriegel, Ng and Sander, SIGMOD 2000).

A point's k-distance is the distance to its k-th nearest neighbour. The reachability distance to a
neighbour is the larger of their distance and the neighbour's k-distance, and density is the inverse
of the mean reachability distance. The score is the negated ratio of the neighbours' mean density
to the point's own: about -1 for an inlier, and lower the more isolated the point is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.errors import DataQualityError
from stridemill.frames import broadcast_if_small
from stridemill.functions.vectors import map_points, to_matrix, vector
from stridemill.layout import FEATURES, READING_ID
from stridemill.operators.neighbours import BROADCAST_POINTS, PointSet, Summary
from stridemill.operators.neighbours.index import PointIndex
from stridemill.workspace import materialize, materialize_columns

NUM_NEIGHBOURS = 20
# Keeps the density of duplicate points finite.
REACHABILITY_EPSILON = 1e-10
IN_PLACE_POINTS = 5_000

Scorer = Callable[[DataFrame], DataFrame]
"""Adds ``lof_score`` to a DataFrame of features. Avoids a shuffle if the model is small enough to broadcast."""


@dataclass(frozen=True)
class LocalOutlierFactor:
    """LOF detector configuration. ``slack`` and ``broadcast_limit`` are passed to the neighbour search."""

    k: int = NUM_NEIGHBOURS
    columns: Sequence[str] = FEATURES
    id_column: str = READING_ID
    slack: float = 0.0
    broadcast_limit: int = BROADCAST_POINTS

    def fit(self, sample_df: DataFrame) -> DataFrame:
        """Return the model table with the id, features, ``k_distance`` and ``density`` of each point.

        The result is empty for fewer than two points. Materialize ``sample_df`` first, as it is read several times.
        """
        sample_df = sample_df.select(self.id_column, *self.columns)
        if (n := sample_df.count()) < 2:
            return sample_df.limit(0).selectExpr(
                "*", "0D AS k_distance", "0D AS density"
            )
        return sample_df.join(
            self._densities(sample_df, self._point_set(sample_df, n), n), self.id_column
        )

    def scorer(self, model_df: DataFrame) -> Scorer:
        """Build a scorer from a model table of any size. A point in the model counts as its own neighbour."""
        model_df = materialize(model_df)
        _validate_sample_size(n := model_df.count())
        return self._scorer(
            self._point_set(model_df, n, carry=["k_distance", "density"]), n
        )

    def fit_scorer(self, sample_df: DataFrame) -> Scorer:
        """Build the equivalent of ``scorer(fit(sample_df))``, sharding the points only once."""
        _validate_sample_size(n := sample_df.count())
        points = self._point_set(sample_df, n)
        densities_df = self._densities(sample_df, points, n).withColumnRenamed(
            self.id_column, "id"
        )
        return self._scorer(points.carrying(densities_df), n)

    def stored_scorer(self, points: DataFrame, point_id: str = "point_id") -> Scorer:
        """Build a scorer from a deployed model, which stores only its points.

        For up to ``IN_PLACE_POINTS`` points, densities are computed on the driver to avoid Spark job startup overhead.
        """
        points = points.select(F.col(point_id).alias(self.id_column), *self.columns)
        table = (
            points.select(self.id_column, vector(self.columns))
            .limit(IN_PLACE_POINTS + 1)
            .toArrow()
        )
        if table.num_rows > IN_PLACE_POINTS:
            return self.fit_scorer(points)
        _validate_sample_size(table.num_rows)
        ids, matrix = self._ids_and_points(table)
        k = min(self.k, len(ids) - 1)
        # Drop each point's first match, which is the point itself or an exact duplicate.
        matches = PointIndex(ids, matrix, k + 1).search(matrix)
        neighbours = matches.rows.reshape(-1, k + 1)[:, 1:]
        distances = matches.distances.reshape(-1, k + 1)[:, 1:]
        k_distance = distances[:, -1].copy()
        density = 1 / _mean_reachability_distance(distances, k_distance[neighbours])
        return self._broadcast_scorer(PointIndex(ids, matrix, k), k_distance, density)

    def _point_set(
        self, points: DataFrame, n: int, carry: Sequence[str] = ()
    ) -> PointSet:
        max_k = min(self.k + 1, n)
        return PointSet.of(
            points,
            max_k,
            self.columns,
            self.id_column,
            carry,
            self.slack,
            self.broadcast_limit,
            n,
        )

    def _densities(self, sample_df: DataFrame, points: PointSet, n: int) -> DataFrame:
        """Return each point's id, ``k_distance`` and ``density``, using one kNN search and a join on neighbour id.

        A point that occurs more than k times has only zero reachability distances. It bypasses the join to avoid skew.
        """
        k = min(self.k, n - 1)
        keys = [self.id_column, "k_distance"]
        knn_df = points.search(sample_df, k, self.id_column, exclude_self=True)
        knn_df = materialize_columns(
            knn_df.withColumn("k_distance", F.element_at("neighbours", -1)["distance"])
        )
        lookup_df = broadcast_if_small(knn_df.select(keys).toDF("_other", "_theirs"), n)
        pairs_df = knn_df.where("k_distance > 0").select(
            *keys, F.inline("neighbours").alias("_distance", "_other")
        )
        # Sort before summing so the floating-point result does not depend on row order.
        reach_dists = F.sort_array(F.collect_list(F.greatest("_distance", "_theirs")))
        mean_dist = F.aggregate(reach_dists, F.lit(0.0), lambda acc, x: acc + x) / k
        densities_df = (
            pairs_df.join(lookup_df, "_other")
            .groupBy(keys)
            .agg((1 / (mean_dist + REACHABILITY_EPSILON)).alias("density"))
        )
        return densities_df.union(
            knn_df.where("k_distance = 0").select(
                *keys, F.lit(1 / REACHABILITY_EPSILON)
            )
        )

    def _scorer(self, points: PointSet, n: int) -> Scorer:
        k = min(self.k, n - 1)
        if points.shards:
            return partial(self._score_by_shard, points, k)
        table = points.rows.select("id", "_vector", "k_distance", "density").toArrow()
        index = PointIndex(*self._ids_and_points(table), k)
        return self._broadcast_scorer(
            index, table["k_distance"].to_numpy(), table["density"].to_numpy()
        )

    def _score_by_shard(self, points: PointSet, k: int, rows: DataFrame) -> DataFrame:
        """Score with a sharded search, passing all columns through to avoid joining the scores back."""
        summary = Summary(
            "lof_score",
            lambda knn: _score(knn["distance"], knn["k_distance"], knn["density"]),
        )
        return points.search(
            rows,
            k,
            self.id_column,
            rows.drop(self.id_column, "lof_score").columns,
            summary=summary,
        )

    def _ids_and_points(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table.column(0).to_numpy(), to_matrix(table.column(1), len(self.columns))

    def _broadcast_scorer(
        self, index: PointIndex, k_distance: np.ndarray, density: np.ndarray
    ) -> Scorer:
        slack = self.slack

        def score_batch(points: np.ndarray) -> np.ndarray:
            matches = index.search(points, slack=slack)
            neighbours = matches.rows.reshape(-1, index.k)
            distances = matches.distances.reshape(-1, index.k)
            return _score(distances, k_distance[neighbours], density[neighbours])

        score_column = map_points(self.columns, score_batch, "double")
        return lambda rows: rows.withColumn("lof_score", score_column)


def _score(
    distances: np.ndarray, k_distances: np.ndarray, densities: np.ndarray
) -> np.ndarray:
    return -densities.mean(axis=1) * _mean_reachability_distance(distances, k_distances)


def _mean_reachability_distance(
    distances: np.ndarray, k_distances: np.ndarray
) -> np.ndarray:
    return np.maximum(distances, k_distances).mean(axis=1) + REACHABILITY_EPSILON


def _validate_sample_size(n: int) -> None:
    if n < 2:
        raise DataQualityError(
            "the local outlier factor needs at least two sampled readings"
        )
