"""Simple NumPy reference implementations used to verify the distributed algorithms."""

import math

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from stridemill.layout import CHANNELS
from tests.support import to_matrix


def clean_table(data_dir):
    """Load the readings sorted by id, dropping rows with nulls or non-finite channel values."""
    table = (
        pq.read_table(f"{data_dir}/readings.parquet").drop_null().sort_by("reading_id")
    )
    return table.filter(np.isfinite(to_matrix(table, CHANNELS)).all(axis=1))


def features(channels, fences=None):
    """Clip the channels and append their magnitudes. Defaults to IQR fences computed from the input."""
    if fences is None:
        q1, q3 = np.quantile(channels, [0.25, 0.75], axis=0)
        fences = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    clipped = np.clip(channels, *fences)
    return np.column_stack([clipped, np.linalg.norm(clipped.reshape(-1, 4, 3), axis=2)])


def stored_limits(data_dir, table_name, names):
    """Read the ``lo`` and ``hi`` bounds from a model table, in the order of ``names``."""
    bounds = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return to_matrix(
        bounds.take(pc.index_in(list(names), bounds.column(0))), ["lo", "hi"]
    ).T


def minmax_scale(points):
    return (points - points.min(axis=0)) / np.ptp(points, axis=0)


def distances(queries, points):
    return np.array(
        [np.sqrt(sum(np.square(points - query).T)) for query in queries]
    ).reshape(len(queries), len(points))


def nearest(queries, points, k, exclude_self=False):
    """Return the indices and distances of the k nearest neighbours, breaking ties by lowest index."""
    distance_matrix = distances(queries, points)
    if exclude_self:
        np.fill_diagonal(distance_matrix, np.nan)
    indices = np.argsort(distance_matrix, axis=1, kind="stable")[
        :, : min(k, len(points) - exclude_self)
    ]
    return indices, np.take_along_axis(distance_matrix, indices, axis=1)


def lof_model(points, k=20):
    """Return the k-distance and local reachability density of each point."""
    indices, knn_distances = nearest(points, points, k, exclude_self=True)
    k_distance = knn_distances[:, -1]
    return k_distance, 1 / (
        np.maximum(knn_distances, k_distance[indices]).mean(axis=1) + 1e-10
    )


def lof_scores(queries, points, k=20):
    k_distance, density = lof_model(points, k)
    indices, knn_distances = nearest(queries, points, min(k, len(points) - 1))
    return -density[indices].mean(axis=1) * (
        np.maximum(knn_distances, k_distance[indices]).mean(axis=1) + 1e-10
    )


def average_path_length(n):
    return n - 1.0 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def path_lengths(nodes, points, node_no=1):
    """Return each point's path length in a tree given as {node_no: (feature_no, split_value, n_rows)}."""
    feature_no, split_value, n_rows = nodes[node_no]
    if feature_no == 0:
        return np.full(len(points), average_path_length(n_rows))
    left_mask = points[:, feature_no - 1] <= split_value
    lengths = np.ones(len(points))
    lengths[left_mask] += path_lengths(nodes, points[left_mask], 2 * node_no)
    lengths[~left_mask] += path_lengths(nodes, points[~left_mask], 2 * node_no + 1)
    return lengths


def independent_forest_scores(queries, train_points, n_trees=200):
    """Score the queries with an independent isolation forest fitted on ``train_points``."""
    rng = np.random.default_rng(7)
    sample_size = min(256, len(train_points))

    def add_path_lengths(sample, query_idx, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            total_lengths[query_idx] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            add_path_lengths(
                sample[op(sample[:, feature], split)],
                query_idx[op(queries[query_idx, feature], split)],
                depth + 1,
            )

    total_lengths = np.zeros(len(queries))
    for _ in range(n_trees):
        add_path_lengths(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(queries)),
            0,
        )
    return -(2 ** (-total_lengths / n_trees / average_path_length(sample_size)))


def blend(iso, lof):
    """Return the combined anomaly score and whether it exceeds the 95th percentile."""
    score = 1 - sum((s - s.min()) / (np.ptp(s) + 1e-9) for s in (iso, lof)) / 2
    return score, score > np.quantile(score, 0.95)


def assign_clusters(points, centres):
    """Return the index of each point's nearest centre and the squared distance to it."""
    squared_distances = np.square(distances(np.asarray(centres), points))
    return squared_distances.argmin(axis=0), squared_distances.min(axis=0)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def cost(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def lowest_kmeans_cost(points, k, n_init=10):
    rng, costs = np.random.default_rng(3), []
    for _ in range(n_init):
        centres = [rng.choice(points)]
        while len(centres) < k:
            weights = assign_clusters(points, centres)[1]
            centres.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(15):
            centres = cluster_means(points, assign_clusters(points, centres)[0])
        costs.append(assign_clusters(points, centres)[1].sum())
    return min(costs)


def silhouettes(points, labels, power=1):
    """Return each point's silhouette coefficient, using distances raised to ``power``."""
    scores = np.zeros(len(points))
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    for i, label in enumerate(labels):
        distance_sums = np.bincount(
            labels, distances(points[i : i + 1], points)[0] ** power
        )
        if sizes[label] > 1:
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[i] = (b - a) / max(a, b) if a or b else 0
    return scores


def mixture_log_densities(points, responsibilities):
    """Re-estimate each Gaussian component from ``responsibilities`` and return the weighted log-densities."""
    log_densities = []
    for weights in responsibilities.T:
        centred = points - np.average(points, axis=0, weights=weights)
        covariance = (centred.T * weights) @ centred / weights.sum() + 1e-6 * np.eye(
            points.shape[1]
        )
        mahalanobis_sq = (centred * np.linalg.solve(covariance, centred.T).T).sum(
            axis=1
        )
        log_densities.append(
            np.log(weights.mean())
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + mahalanobis_sq) / 2
        )
    return np.column_stack(log_densities)
