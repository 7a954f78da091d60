"""Tests for online scoring and serving model validation."""

import math

import pytest

from stridemill.errors import IncompleteModelError
from stridemill.layout import CHANNELS
from stridemill.operators.scoring import ServingModel, score_readings
from tests.support import get_physical_plan

IQR_BOUNDS = {channel: [-10.0, 10.0] for channel in CHANNELS}
# Cluster 10 has the first sensor at (3, 4, 0); cluster 2 is at rest (all zeros).
CENTROIDS = {10: [3.0, 4.0, *[0.0] * 10, 5.0, 0.0, 0.0, 0.0], 2: [0.0] * 16}
MODEL = ServingModel(IQR_BOUNDS, CENTROIDS, threshold=1 / 3)


def predict(spark, *leading_values, model=MODEL):
    reading_df = spark.createDataFrame(
        [tuple(map(float, [*leading_values, *[0] * 12][:12]))], list(CHANNELS)
    )
    return score_readings(reading_df, model).first()


def test_reading_at_centroid_scores_zero(spark):
    assert predict(spark, 3, 4) == (
        10,
        0.0,
        0.0,
        False,
        False,
        [7.071068, 0.0],
        5.0,
        0.0,
        0.0,
        0.0,
    )


def test_equidistant_reading_gets_lower_cluster_id_and_triggers_alert(spark):
    assert predict(spark, 1.5, 2)[:5] == (2, 3.535534, 1.0, True, True)


def test_extreme_values_are_clipped_before_scoring(spark):
    prediction = predict(spark, *[9999] * 12)
    assert prediction == predict(spark, *[10] * 12)
    assert (prediction.al_mag, prediction.distances[0]) == (
        round(math.sqrt(300), 6),
        round(math.sqrt(2400), 6),
    )


def test_anomaly_flag_uses_unrounded_ratio(spark):
    below, above = (
        predict(spark, 3 * fraction, 4 * fraction) for fraction in (0.249999, 0.250001)
    )
    assert (below.anomaly_score, below.is_anomaly) == (0.3333, False)
    assert (above.anomaly_score, above.is_anomaly) == (0.3333, True)


def test_scoring_uses_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        score_readings(spark.read.parquet(f"{data_dir}/readings.parquet"), MODEL)
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "parts",
    [
        ({}, CENTROIDS, 0.5),
        (IQR_BOUNDS, {}, 0.5),
        (IQR_BOUNDS, {0: [0.0] * 15 + [None]}, 0.5),
        (IQR_BOUNDS, CENTROIDS, None),
    ],
)
def test_incomplete_model_is_rejected(parts):
    with pytest.raises(IncompleteModelError):
        ServingModel(*parts)
