"""Online scoring: assign the nearest centroid in raw units and use a distance ratio as the anomaly score.

Scoring is a single projection with no shuffle or Python UDFs, so it supports both batch and streaming.
Training assigns clusters in scaled space, so the two assignments may differ for some readings.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.errors import IncompleteModelError
from stridemill.frames import with_expressions
from stridemill.functions.numeric import array_of, number, quoted
from stridemill.layout import CHANNELS, CLUSTER_ID, FEATURES, MAGNITUDES
from stridemill.operators.clustering.assignment import Centres, with_nearest_centre
from stridemill.operators.features import Bounds, with_features
from stridemill.operators.quantiles import exact_quantiles
from stridemill.workspace import materialize

# Avoids division by zero when a reading coincides with every centroid.
DISTANCE_EPSILON = 1e-9
# A published score strictly above this raises an alert.
ALERT_THRESHOLD = 0.9


@dataclass(frozen=True)
class ServingModel:
    """Model parameters for online scoring, validated for completeness on construction."""

    fences: Bounds
    centroids: Centres
    threshold: float

    def __post_init__(self):
        def is_valid_vector(values, expected_length: int) -> bool:
            return len(values) == expected_length and all(
                x is not None and math.isfinite(x) for x in values
            )

        if invalid_channels := [
            name
            for name in CHANNELS
            if not is_valid_vector(self.fences.get(name) or (), 2)
        ]:
            raise IncompleteModelError(
                f"the model has no fences for {invalid_channels}"
            )
        if not self.centroids or not all(
            is_valid_vector(centroid, len(FEATURES))
            for centroid in self.centroids.values()
        ):
            raise IncompleteModelError(
                "the model needs centroids with a value for every feature"
            )
        if not is_valid_vector([self.threshold], 1):
            raise IncompleteModelError("the model has no combined threshold")


def with_distance_ratio(
    readings: DataFrame, fences: Bounds, centroids: Centres
) -> DataFrame:
    """Add the features, ``cluster_id``, centroid ``distance`` and ``ratio`` (nearest / farthest distance)."""
    assigned = with_nearest_centre(with_features(readings, fences), centroids, FEATURES)
    ratio = f"least(sqrt(sq_distance) / (sqrt(array_max(sq_distances)) + {number(DISTANCE_EPSILON)}), 1D)"
    return with_expressions(assigned, {"distance": "sqrt(sq_distance)", "ratio": ratio})


def score_readings(
    readings: DataFrame, model: ServingModel, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the prediction columns for each complete reading.

    ``is_anomaly`` is based on the unrounded ratio, while ``alert`` uses the rounded ``anomaly_score``.
    ``distances`` is ordered by cluster ID.
    """
    distances = array_of(
        f"round(sqrt(sq_distances[{i}]), 6)" for i in range(len(model.centroids))
    )
    return with_distance_ratio(readings, model.fences, model.centroids).selectExpr(
        *map(quoted, passthrough_cols),
        CLUSTER_ID,
        "round(distance, 6) AS distance",
        "round(ratio, 4) AS anomaly_score",
        f"ratio > {number(model.threshold)} AS is_anomaly",
        f"round(ratio, 4) > {number(ALERT_THRESHOLD)} AS alert",
        f"{distances} AS distances",
        *(f"round({name}, 6) AS {name}" for name in MAGNITUDES),
    )


def materialize_ratios(
    readings: DataFrame, fences: Bounds, centroids: Centres
) -> DataFrame:
    """Materialize each reading's ``ratio`` to avoid recomputing it on every calibration scan."""
    return materialize(with_distance_ratio(readings, fences, centroids).select("ratio"))


def calibrate_threshold(ratios: DataFrame, tail_fraction: float = 0.05) -> float | None:
    """Return the ``1 - tail_fraction`` quantile of the ratios, or ``None`` if the input is empty."""
    return exact_quantiles(ratios, ["ratio"], [1 - tail_fraction]).get("ratio", [None])[
        0
    ]


def calibration_report(
    readings: DataFrame, model: ServingModel, tail_fraction: float = 0.05
) -> DataFrame:
    """Return a single row comparing anomaly counts under the stored and calibrated thresholds."""
    ratios = materialize_ratios(readings, model.fences, model.centroids)
    agg_exprs = [F.count("*").alias("n")]
    for name, threshold in (
        ("stored", model.threshold),
        ("calibrated", calibrate_threshold(ratios, tail_fraction)),
    ):
        cutoff = F.lit(threshold).cast("double")
        agg_exprs += [
            cutoff.alias(f"{name}_threshold"),
            F.count_if(F.col("ratio") > cutoff).alias(f"flagged_{name}"),
        ]
    return ratios.agg(*agg_exprs)
