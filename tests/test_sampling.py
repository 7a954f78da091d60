"""Tests that samples have the requested size, are uniform, and do not depend on input partitioning."""

from collections import Counter

import numpy as np
import pytest

from stridemill import frames
from stridemill.errors import DataQualityError
from stridemill.operators import ranking, sampling
from stridemill.queries import preparation
from tests import brute_force
from tests.support import get_physical_plan, collect_sorted_rows

STRATUM_SIZES = {0: 30_005, 1: 5, 2: 15, 3: 25, 4: 35, 5: 1, None: 16}


@pytest.fixture(scope="module")
def rows(spark):
    labels = [label for label, size in STRATUM_SIZES.items() for _ in range(size)]
    records = ((3 * i - 500, label) for i, label in enumerate(labels))
    return frames.create_local_dataframe(
        spark, records, "reading_id bigint, activity int"
    )


@pytest.mark.parametrize("size", [0, 1, 5_000, 30_101, 30_102, 10**6])
def test_sample_n_returns_requested_size(rows, size):
    sampled_rows = collect_sorted_rows(sampling.sample_n(rows, size, "train"))
    assert len(sampled_rows) == min(size, 30_102)
    assert sampled_rows == collect_sorted_rows(
        rows.where(sampling.in_fixed_sample(rows, size, "train"))
    )


@pytest.mark.parametrize("large", [False, True])
def test_exact_stratified_sample_sizes_round_half_to_even(rows, monkeypatch, large):
    if large:
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(ranking, "WINDOW_ROWS", 0)
    flagged_rows = sampling.mark_stratified(rows, exact=True).collect()
    assert len(flagged_rows) == 30_102
    assert Counter(row.activity for row in flagged_rows if row.in_sample) == {
        0: 3000,
        2: 2,
        3: 2,
        4: 4,
        None: 2,
    }


@pytest.mark.parametrize("exact", [False, True])
def test_sampling_fraction_boundaries(rows, exact):
    assert (
        sampling.mark_stratified(rows, 0.0, exact=exact).where("in_sample").count() == 0
    )
    assert (
        sampling.mark_stratified(rows, 1.0, exact=exact).where("in_sample").count()
        == 30_102
    )
    with pytest.raises(ValueError, match="fraction"):
        sampling.mark_stratified(rows, 1.1, exact=exact)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_n(df, 700, "eval", seed=seed),
        lambda df, seed: sampling.mark_stratified(df, seed=seed).where("in_sample"),
        lambda df, seed: sampling.mark_stratified(df, exact=True, seed=seed).where(
            "in_sample"
        ),
    ],
)
def test_sample_depends_on_seed_but_not_partitioning(rows, draw):
    baseline = collect_sorted_rows(draw(rows, 42))
    assert collect_sorted_rows(draw(rows.repartition(7), 42)) == baseline
    assert collect_sorted_rows(draw(rows, 43)) != baseline


def test_bernoulli_sampling_does_not_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(
        preparation.stratified_sample(spark, data_dir)
    )


def test_duplicate_ids_never_produce_wrong_sample_size(rows):
    with pytest.raises(DataQualityError, match="unique"):
        sampling.in_fixed_sample(rows.union(rows), 101, "train")
    assert sampling.sample_n(rows.union(rows), 101, "train").count() == 101


def assert_uniform(sample_mask, *groupings):
    for labels in (*groupings, np.arange(len(sample_mask)) * 10 // len(sample_mask)):
        _, group_indices, group_sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        expected = group_sizes * sample_mask.mean()
        assert (
            np.abs(np.bincount(group_indices, sample_mask) - expected)
            <= 5 * np.sqrt(expected) + 3
        ).all()


@pytest.mark.parametrize(
    "query", [preparation.stratified_sample, preparation.stratified_sample_exact]
)
def test_stratified_samples_are_uniform(spark, data_dir, query):
    readings = brute_force.clean_table(data_dir)
    sample_mask = (
        query(spark, data_dir).toArrow().sort_by("reading_id")["in_sample"].to_numpy()
    )
    assert abs(sample_mask.sum() - len(readings) / 10) <= 5 * np.sqrt(
        len(readings) / 10
    )
    assert_uniform(
        sample_mask, readings["activity"].to_numpy(), readings["subject"].to_numpy()
    )


def test_train_and_eval_samples_are_uniform_and_independent(spark, data_dir):
    readings = brute_force.clean_table(data_dir)
    flagged_df = preparation.sample_train_eval(
        spark, data_dir, len(readings) // 2, len(readings) // 3
    )
    flags = flagged_df.toArrow().sort_by("reading_id")
    train_mask = flags["in_train"].to_numpy()
    eval_mask = flags["in_eval"].to_numpy()
    assert (train_mask.sum(), eval_mask.sum()) == (
        len(readings) // 2,
        len(readings) // 3,
    )
    assert_uniform(train_mask, eval_mask, readings["subject"].to_numpy())
    assert_uniform(eval_mask, train_mask, readings["activity"].to_numpy())
