"""Tests that compare exact and approximate quantiles against NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from stridemill import frames
from stridemill.operators import quantiles, ranking

PROBABILITIES = [0.75, 0.0, 0.05, 0.5, 0.501, 1.0]
N = 40_000


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(0)
    return {
        "smooth": rng.normal(size=N),
        "mostly one value": np.where(rng.random(N) < 0.6, 0.25, rng.normal(size=N)),
        "few_values": rng.integers(0, 3, N).astype(float),
        "wild": rng.standard_cauchy(N) * 10.0 ** rng.integers(-200, 200, N),
        "with_gaps": np.where(
            rng.random(N) < 0.3, rng.choice([np.nan, np.inf, -np.inf], N), rng.random(N)
        ),
    }


@pytest.fixture(scope="module")
def groups():
    return [
        "alone",
        *np.random.default_rng(1).choice(["hot"] * 6 + [None] * 3 + ["small"], N - 1),
    ]


@pytest.fixture(scope="module")
def table(spark, values, groups):
    return (
        spark.createDataFrame(pa.table({**values, "g": groups}))
        .repartition(5)
        .checkpoint()
    )


def compute_expected_quantiles(column):
    return pytest.approx(
        np.quantile(column[np.isfinite(column)], PROBABILITIES), rel=1e-11, abs=0
    )


def assert_exact_quantiles(df, values, groups, sorted_group_rows):
    overall = quantiles.exact_quantiles(df, list(values), PROBABILITIES)
    assert overall == {
        name: compute_expected_quantiles(column) for name, column in values.items()
    }
    grouped = quantiles.grouped_quantiles(
        df, ["g"], list(values), PROBABILITIES, sorted_group_rows
    ).collect()
    group_values = {
        (g, name): column[np.array(groups) == g]
        for g in set(groups)
        for name, column in values.items()
    }
    expected = {
        key: (np.isfinite(arr).sum(), compute_expected_quantiles(arr))
        for key, arr in group_values.items()
        if np.isfinite(arr).any()
    }
    assert len(grouped) == len(expected)
    assert {
        (group, name): (n, actual) for group, name, n, actual in grouped
    } == expected


@pytest.mark.parametrize("sorted_group_rows", [0, 5_000, N])
def test_exact_for_any_large_group_threshold(table, values, groups, sorted_group_rows):
    assert_exact_quantiles(table, values, groups, sorted_group_rows)


def test_exact_when_broadcast_and_window_limits_are_exceeded(
    table, values, groups, monkeypatch, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 0)
    assert_exact_quantiles(table, values, groups, 5_000)


def test_brackets_are_widened_when_they_miss_target_rank(
    table, values, groups, monkeypatch
):
    monkeypatch.setattr(quantiles, "BRACKET_MARGINS", (0.0, 1.0))
    assert_exact_quantiles(table, values, groups, 5_000)


def test_exact_when_brackets_come_from_undersized_sample(
    table, values, groups, monkeypatch
):
    monkeypatch.setattr(quantiles, "SAMPLE_FACTOR", 100 * quantiles.BRACKET_ERROR**2)
    assert_exact_quantiles(table, values, groups, 5_000)


def test_exact_when_input_size_is_overestimated(table, values, monkeypatch):
    monkeypatch.setattr(quantiles, "input_bytes", lambda df: 2**63)
    assert quantiles.exact_quantiles(table, ["smooth"], PROBABILITIES) == {
        "smooth": compute_expected_quantiles(values["smooth"])
    }


def test_approximate_sketch_uses_all_rows_regardless_of_size_estimate(
    table, values, monkeypatch
):
    baseline = quantiles.approximate_quantiles(table, ["smooth"], [0.0, 0.5, 1.0], 0.1)[
        "smooth"
    ]
    monkeypatch.setattr(quantiles, "input_bytes", lambda df: 2**40)
    assert (
        quantiles.approximate_quantiles(table, ["smooth"], [0.0, 0.5, 1.0], 0.1)[
            "smooth"
        ]
        == baseline
    )
    assert baseline[::2] == [values["smooth"].min(), values["smooth"].max()]


def test_approximate_quantiles_are_input_values_within_rank_error(table, values):
    sorted_values = np.sort(values["smooth"])
    for p, actual in zip(
        [0.25, 0.75],
        quantiles.approximate_quantiles(table, ["smooth"], [0.25, 0.75], 0.01)[
            "smooth"
        ],
    ):
        rank = np.searchsorted(sorted_values, actual)
        assert sorted_values[rank] == actual
        assert abs(rank / N - p) <= 0.01


def test_all_null_and_empty_columns_are_omitted(spark):
    df = spark.createDataFrame([(None, 3.0)], "a double, b double")
    assert quantiles.exact_quantiles(df, ["a", "b"], [0.5]) == {"b": [3.0]}
    assert quantiles.exact_quantiles(df.limit(0), ["a", "b"], [0.5]) == {}
    assert quantiles.approximate_quantiles(df.limit(0), ["a", "b"], [0.5], 0.01) == {}


def test_invalid_arguments_are_rejected(table):
    with pytest.raises(ValueError, match="0..1"):
        quantiles.exact_quantiles(table, ["smooth"], [1.5])
    with pytest.raises(ValueError, match="rank error"):
        quantiles.approximate_quantiles(table, ["smooth"], [0.5], 1e-9)
