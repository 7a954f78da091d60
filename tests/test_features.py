"""Test data cleaning, profiling and feature engineering on worked examples."""

import math

import pytest

from stridemill.errors import DataQualityError, IncompleteModelError
from stridemill.layout import CHANNELS, FEATURES
from stridemill.operators import cleaning, features
from stridemill.sources.models import load_scaler, save_scaler
from stridemill.sources.tables import read_stage, write_stage
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def spike(spark):
    return spark.createDataFrame(
        [(float(x), 0.1) for x in (1, 2, 3, 4, 5, 100)], "x double, flat double"
    )


@pytest.fixture(scope="module")
def gaps(spark):
    rows = [
        (None, "a"),
        (math.nan, "a"),
        (math.inf, "a"),
        (-math.inf, ""),
        (9.0, None),
        (1.0, ""),
    ]
    return spark.createDataFrame(rows, "x double, label string")


def test_clipping_bounds_are_inclusive(spike):
    assert collect_sorted_rows(features.clipping_report(spike, {"x": (2, 5)})) == [
        ("x", 2.0, 5.0, 6, 1, 1, 33.33, 2.0, 5.0, 0)
    ]


def test_missing_values_are_counted_dropped_and_not_clipped(gaps):
    assert collect_sorted_rows(cleaning.missing_values(gaps, ["x"], ["label"])) == [
        ("label", 1, 0, 0, 1),
        ("x", 1, 1, 2, 4),
    ]
    assert collect_sorted_rows(cleaning.drop_incomplete(gaps, ["x"], ["label"])) == [
        (1.0, "")
    ]
    assert collect_sorted_rows(features.winsorize(gaps, {"x": (0, 5)}), "x") == [
        (None,)
    ] * 4 + [(1.0,), (5.0,)]


def test_computes_magnitude_and_assembles_feature_vector(spark):
    df = spark.createDataFrame(
        [(3.0, 4.0, 12.0), (3.0, None, 12.0)], "a double, b double, c double"
    )
    features_df = features.assemble_features(
        features.add_magnitudes(df, {"m": "abc"}), ["m", "a"]
    )
    assert collect_sorted_rows(features_df, "m", "features") == [
        (None, None),
        (13.0, [13.0, 3.0]),
    ]


def test_values_outside_fences_fail_validation():
    with pytest.raises(DataQualityError, match="'b'"):
        features.validate_within_fences(
            {"a": (0, 1), "b": (0, 1.5)}, {"a": (0, 1), "b": (0, 1)}
        )


def test_saved_scaler_overwrites_previous_and_round_trips(spark, tmp_path):
    path = str(tmp_path / "scaler.json")
    with pytest.raises(IncompleteModelError, match="missing"):
        load_scaler(spark, path)
    save_scaler(spark, features.Scaler({}, {}), path)
    with pytest.raises(IncompleteModelError, match="every feature"):
        load_scaler(spark, path)
    scaler = features.Scaler(
        dict.fromkeys(CHANNELS, (-1 / 3, 1e300)),
        dict.fromkeys(FEATURES, (5e-324, math.pi)),
    )
    save_scaler(spark, scaler, path)
    assert load_scaler(spark, path) == scaler


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_stage_overwrites_data_and_schema(
    spark, spike, gaps, tmp_path, file_format
):
    path = str(tmp_path / "stage")
    write_stage(gaps, path, file_format, partition_by=["label"])
    write_stage(spike, path, file_format)
    stored_df = read_stage(spark, path, file_format)
    assert (stored_df.columns, collect_sorted_rows(stored_df)) == (
        spike.columns,
        collect_sorted_rows(spike),
    )
