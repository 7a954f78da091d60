"""Test invariants of the clustering queries, which have no single correct result."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from stridemill.layout import CHANNELS, FEATURES
from stridemill.queries import segments
from tests import brute_force
from tests.support import to_matrix


@pytest.fixture(scope="module")
def channels(data_dir):
    return to_matrix(brute_force.clean_table(data_dir), CHANNELS)


@pytest.fixture(scope="module")
def points(channels):
    return brute_force.minmax_scale(brute_force.features(channels))


@pytest.fixture(scope="module")
def lowest_cost(points):
    return brute_force.lowest_kmeans_cost(points, 5)


@pytest.fixture(scope="module")
def deployed(data_dir, channels):
    """Return the reading features and centroids, min-max scaled with the deployed model's ranges."""
    lo, hi = brute_force.stored_limits(data_dir, "model_ranges", FEATURES)
    features = brute_force.features(
        channels, brute_force.stored_limits(data_dir, "model_fences", CHANNELS)
    )
    centroids = to_matrix(
        pq.read_table(f"{data_dir}/model_centroids.parquet").sort_by("cluster_id"),
        FEATURES,
    )
    return (features - lo) / (hi - lo), (centroids - lo) / (hi - lo)


def assert_duplicates_have_same_results(points, results):
    assert len(np.unique(np.column_stack([points, results]), axis=0)) == len(
        np.unique(points, axis=0)
    )


def test_sampled_silhouette_is_close_to_brute_force_on_separate_sample(
    spark, data_dir, deployed
):
    points, centroids = deployed
    ((n_rows, n_sampled, silhouette),) = segments.silhouette_euclidean(
        spark, data_dir
    ).collect()
    assert (n_rows, n_sampled) == (len(points), min(5000, len(points)))
    reference_sample = points[:: 1 + len(points) // 6000]
    labels, _ = brute_force.assign_clusters(reference_sample, centroids)
    assert silhouette == pytest.approx(
        brute_force.silhouettes(reference_sample, labels).mean(), abs=0.02
    )
