"""Isolation forest (Liu, Ting and Zhou, ICDM 2008).

A forest is stored as a table of nodes. The root of a tree is node 1, and node n has children 2n and 2n + 1.
Values up to and including ``split_value`` go left. ``feature_no`` is 1-based, with 0 marking a leaf.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.errors import IncompleteModelError
from stridemill.frames import collect_bounded, create_local_dataframe
from stridemill.functions.vectors import map_points, to_matrix, vector
from stridemill.layout import FEATURES, READING_ID, SEED
from stridemill.operators.sampling import sample_n, sampling_hash
from stridemill.workspace import materialize

NUM_TREES = 200
ROWS_PER_TREE = 256
EULER_GAMMA = 0.5772156649
# Caps the forest size, and therefore the number of sampled rows, regardless of input size.
MAX_NODES = 2_000_000
_POINTS_PER_TILE, _TREES_PER_TILE = 4_096, 8

NODE_SCHEMA = (
    "tree_id bigint, node_no int, feature_no int, split_value double, n_rows int"
)


def fit_forest(
    df: DataFrame,
    columns: Sequence[str] = FEATURES,
    trees: int = NUM_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    id_column: str = READING_ID,
    seed: int = SEED,
) -> DataFrame:
    """Fit the trees in parallel, each on its own uniform sample of ``df``, and return the node table.

    Each tree samples row ranks from the full table. The ranks can refer to any random row ordering,
    so the distinct ranks are mapped to the rows with the lowest sampling hashes, found in a single scan.
    """
    if not 0 < 2 * trees * rows_per_tree <= MAX_NODES:
        raise ValueError(f"a forest must have between 1 and {MAX_NODES:,} nodes")
    spark, row_count = df.sparkSession, df.count()
    if row_count == 0:
        return create_local_dataframe(spark, [], NODE_SCHEMA)

    sample_size = min(rows_per_tree, row_count)
    n_features = len(columns)
    rng = np.random.default_rng(seed)
    ranks = np.concatenate(
        [rng.choice(row_count, sample_size, replace=False) for _ in range(trees)]
    )
    unique_ranks, inverse = np.unique(ranks, return_inverse=True)
    points_df = df.select(id_column, vector(columns).alias("_vector"))
    sample_df = materialize(
        sample_n(points_df, len(unique_ranks), "forest", id_column, seed, row_count)
    )
    hashes_df = sample_df.select(
        id_column, sampling_hash("forest", id_column, seed).alias("_ticket")
    )
    ids = (
        collect_bounded(hashes_df, len(unique_ranks), "the draws")
        .sort_by("_ticket")[id_column]
        .take(inverse)
    )
    ids_df = spark.createDataFrame(
        pa.table({"tree_id": np.repeat(np.arange(trees), sample_size), id_column: ids})
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        return _grow_tree(
            sample["tree_id"][0].as_py(), to_matrix(sample["_vector"], n_features), seed
        )

    train_df = sample_df.join(F.broadcast(ids_df), id_column).repartition(
        spark.sparkContext.defaultParallelism, "tree_id"
    )
    return train_df.groupBy("tree_id").applyInArrow(fit_tree, NODE_SCHEMA)


def _grow_tree(tree_id: int, points: np.ndarray, seed: int) -> pa.Table:
    rng = np.random.default_rng([seed, 1 + tree_id])
    first_node_at_max_depth = 1 << math.ceil(math.log2(len(points)))
    nodes, stack = [], [(1, points)]
    while stack:
        node, node_points = stack.pop()
        lo = node_points.min(axis=0)
        hi = node_points.max(axis=0)
        splittable_features = np.flatnonzero(lo < hi)
        if node >= first_node_at_max_depth or not len(splittable_features):
            nodes.append((node, 0, 0.0, len(node_points)))
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        split = (1 - fraction) * lo[feature] + fraction * hi[feature]
        if not lo[feature] <= split < hi[feature]:
            split = lo[feature]
        is_left = node_points[:, feature] <= split
        nodes.append((node, feature + 1, split, len(node_points)))
        stack += [
            (2 * node, node_points[is_left]),
            (2 * node + 1, node_points[~is_left]),
        ]
    node_no, feature_no, split_value, n_rows = zip(*nodes)
    return pa.table(
        {
            "tree_id": np.full(len(nodes), tree_id),
            "node_no": np.int32(node_no),
            "feature_no": np.int32(feature_no),
            "split_value": np.float64(split_value),
            "n_rows": np.int32(n_rows),
        }
    )


def average_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` points."""
    n = np.maximum(n_rows, 2)
    return np.where(
        n_rows > 2, 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n, n_rows - 1.0
    )


@dataclass(frozen=True)
class IsolationForest:
    """Array representation of a forest, suitable for broadcasting to tasks.

    ``cuts`` holds each feature's split thresholds in ascending order, ending in infinity, and ``splits``
    indexes into their concatenation. A node at depth d is stored at ``splits[2**d + path_code, tree]``,
    where bit i of the path code is set if the path branches right at depth i. All thresholds below a leaf
    are infinite, so a point's path code after the last level indexes ``path_lengths[tree, path_code]``.
    """

    cuts: list[np.ndarray]
    splits: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    @classmethod
    def load(cls, nodes_df: DataFrame) -> "IsolationForest":
        """Load a forest from a node table of at most ``MAX_NODES`` rows."""
        selected_df = nodes_df.select(
            "tree_id", "node_no", "feature_no", "split_value", "n_rows"
        )
        table = collect_bounded(selected_df, MAX_NODES, "the forest")
        if not table.num_rows:
            raise IncompleteModelError("the forest has no trees")
        tree_id, node, feature_no, split_value, n_rows = (
            column.to_numpy() for column in table.columns
        )
        _, tree = np.unique(tree_id, return_inverse=True)
        depth = np.log2(node).astype(int)
        is_leaf = feature_no == 0
        path_code = np.zeros_like(depth)
        for i in range(depth.max()):
            path_code += np.where(
                i < depth, (node >> np.maximum(depth - 1 - i, 0) & 1) << i, 0
            )

        path_lengths = np.zeros((tree.max() + 1, 1 << depth.max()))
        path_lengths[tree[is_leaf], path_code[is_leaf]] = depth[
            is_leaf
        ] + average_path_length(n_rows[is_leaf])
        feature_masks = [
            feature_no == feature for feature in range(1, max(feature_no.max(), 1) + 1)
        ]
        cuts = [
            np.unique(np.append(split_value[mask], np.inf)) for mask in feature_masks
        ]
        splits = np.full(path_lengths.shape[::-1], len(cuts[0]) - 1)
        offset = 0
        for mask, values in zip(feature_masks, cuts):
            splits[(1 << depth[mask]) + path_code[mask], tree[mask]] = (
                offset + np.searchsorted(values, split_value[mask])
            )
            offset += len(values)
        return cls(cuts, splits, path_lengths, int(n_rows[node == 1].max()))

    def mean_paths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's mean path length over all trees."""
        tiles = np.array_split(points, 1 + len(points) // _POINTS_PER_TILE)
        return np.concatenate([self._summed_paths(tile) for tile in tiles]) / len(
            self.path_lengths
        )

    def _summed_paths(self, points: np.ndarray) -> np.ndarray:
        """Sum each point's path lengths over all trees, using per-node bitsets to process 64 points per operation."""
        above_split = _above_split_bitsets(self.cuts, points)
        total = np.zeros(len(points))
        for start in range(0, len(self.path_lengths), _TREES_PER_TILE):
            splits = self.splits[:, start : start + _TREES_PER_TILE]
            node_bitsets = np.empty((*splits.shape, above_split.shape[1]), np.uint64)
            node_bitsets[0] = ~np.uint64(0)
            path_codes = np.zeros(
                (splits.shape[1], len(points)), np.min_scalar_type(len(splits) - 1)
            )
            for depth in range(len(splits).bit_length() - 1):
                left = node_bitsets[: 1 << depth]
                right = node_bitsets[1 << depth : 2 << depth]
                np.bitwise_and(
                    left,
                    above_split.take(splits[1 << depth : 2 << depth], axis=0),
                    out=right,
                )
                left ^= right
                right_bits = np.bitwise_or.reduce(right).view(np.uint8)
                path_codes += np.unpackbits(
                    right_bits, 1, len(points), "little"
                ) * path_codes.dtype.type(1 << depth)
            for lengths, path_code in zip(self.path_lengths[start:], path_codes):
                total += lengths.take(path_code)
        return total

    def score(self, df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
        """Add ``mean_path`` and ``iso_score`` without a shuffle. Scores are in [-1, 0]; lower is more anomalous."""
        normalized_length = F.try_divide(
            "mean_path", F.lit(float(average_path_length(self.rows_per_tree)))
        )
        paths_df = df.withColumn(
            "mean_path", map_points(columns, self.mean_paths, "double")
        )
        return paths_df.withColumn("iso_score", -F.pow(2.0, -normalized_length))


def _above_split_bitsets(cuts: list[np.ndarray], points: np.ndarray) -> np.ndarray:
    """For every cut of every feature, the bit set of the points that lie above it."""
    n_words = -(-len(points) // 64)
    bitsets = np.zeros((sum(map(len, cuts)), n_words), np.uint64)
    offset = 0
    for thresholds, values in zip(cuts, points.T):
        feature_bitsets = bitsets[offset : offset + len(thresholds)]
        order = np.argsort(values)
        word_indices = np.searchsorted(thresholds, values[order]) * n_words + (
            order >> 6
        )
        np.add.at(
            feature_bitsets.ravel(),
            word_indices,
            np.uint64(1) << (order & 63).astype(np.uint64),
        )
        np.invert(feature_bitsets.cumsum(axis=0), out=feature_bitsets)
        offset += len(thresholds)
    return bitsets
