"""Tests for the built-in queries on the sharded code path, used when the point set is too large to broadcast."""

import pytest

from stridemill import frames
from stridemill.operators import lof
from stridemill.operators.neighbours import PointSet, shards
from stridemill.queries import detectors
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def large_tables(monkeypatch):
    monkeypatch.setattr(PointSet, "is_broadcast", staticmethod(lambda *_: False))
    monkeypatch.setattr(lof, "IN_PLACE_POINTS", 0)
    monkeypatch.setattr(shards, "LARGEST_SHARD", 300)
    monkeypatch.setattr(frames, "BYTES_PER_CORE", 0)


def test_approximate_lof_scores_use_one_shuffle(spark, small_dir):
    assert (
        get_physical_plan(detectors.lof_scores_approx(spark, small_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_approximate_knn_graph_uses_one_shuffle(spark, small_dir):
    assert (
        get_physical_plan(detectors.knn_graph_approx(spark, small_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_knn_join_uses_one_shuffle_and_no_cogroup(spark, small_dir):
    plan = get_physical_plan(detectors.knn_join(spark, small_dir))
    assert "CoGroups" not in plan and plan.count("Exchange") == 1
