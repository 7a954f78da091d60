"""In-memory k-nearest-neighbour search over a bounded set of points within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stridemill.operators.neighbours.cells import ROUNDING_TOLERANCE_FACTOR, Cells

LEAF_POINTS = 1_024
# Tiles are sized to fit in the CPU cache.
_SCORES_PER_TILE = 1 << 17
_PAIRS_PER_TILE = 2_048
# Each pass holds a few hundred candidates per query, which dominates a task's memory usage.
QUERIES_PER_PASS = 5_000
# Cells within this fraction of the squared radius contain most neighbours, so they are searched first.
_CLOSE_FRACTION = 0.08


class Matches(NamedTuple):
    """Neighbours of all queries as flat arrays, ordered by query and then by ascending distance."""

    counts: np.ndarray
    rows: np.ndarray
    distances: np.ndarray


class Leaf:
    """The points of one k-d tree leaf, centred and laid out for float32 matrix multiplication."""

    def __init__(self, members: np.ndarray, points: np.ndarray):
        self.members = members
        self.origin = points.mean(axis=0)
        with np.errstate(over="ignore"):
            squared_norms = np.square(points - self.origin).sum(axis=1)
            self.weights = np.vstack(
                [-2 * (points - self.origin).T, squared_norms]
            ).astype(np.float32)
        self.extent = squared_norms.max()

    def shortlist(
        self, queries: np.ndarray, query_idx: np.ndarray, limits: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield candidate (query, point) index pairs that may be within the squared-distance ``limits``.

        A query's limit is tightened in place when the leaf contains k closer points.
        """
        augmented = np.ones((len(query_idx), len(self.weights)), np.float32)
        augmented[:, :-1] = centred = queries.take(query_idx, axis=0) - self.origin
        squared_norms = np.einsum("ij,ij->i", centred, centred)
        finfo = np.finfo(np.float32)
        error = (
            (len(self.weights) + 4)
            * finfo.eps
            * (2 * np.sqrt(squared_norms * self.extent) + self.extent)
        )
        error += 1e-14 * squared_norms + finfo.tiny
        error[~(squared_norms + self.extent < finfo.max / 4)] = np.inf

        tile_size = max(1, _SCORES_PER_TILE // len(self.members))
        for tile in (
            slice(start, start + tile_size)
            for start in range(0, len(query_idx), tile_size)
        ):
            # Each score is the squared distance minus the centred query's squared norm, accurate to within `error`.
            rows = query_idx[tile]
            scores = augmented[tile] @ self.weights
            offset = error[tile] - squared_norms[tile]
            hits = (
                _indices_within_limits(scores, limits[rows] + offset)
                if np.isfinite(limits[rows]).all()
                else None
            )
            if hits is None or len(hits) > 2 * k * len(rows):
                if len(self.members) >= k:
                    kth_score = np.partition(scores, k - 1, axis=1)[:, k - 1]
                    limits[rows] = np.fmin(
                        limits[rows], kth_score + squared_norms[tile] + error[tile]
                    )
                hits = _indices_within_limits(scores, limits[rows] + offset)
            hit_rows = hits // len(self.members)
            yield rows[hit_rows], self.members[hits - hit_rows * len(self.members)]


class PointIndex:
    """Exact k-nearest-neighbour search, with ties broken by lowest id.

    Candidates are selected by matrix multiplication, with a tolerance for rounding error. Their
    distances are then recomputed by direct subtraction, so identical points have distance 0 and
    results do not depend on how queries are batched.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self.k, self._ids, self._points = k, ids, points
        self._cells, rows_by_cell = split_into_leaves(ids, points, k)
        self._leaves = {
            cell: Leaf(rows, points[rows]) for cell, rows in rows_by_cell.items()
        }

    def search(
        self,
        queries: np.ndarray,
        radii: np.ndarray | None = None,
        slack: float = 0.0,
        reach: np.ndarray | None = None,
    ) -> Matches:
        """Return each query's nearest neighbours. If ``radii`` is given, points beyond the radius may be omitted.

        A positive ``slack`` makes the search approximate: cells farther than ``reach / (1 + slack)`` are pruned.
        ``reach`` defaults to the k-th nearest distance within the leaf containing the query.
        """
        limits = np.full(len(queries), np.inf)
        results = []
        for start in range(0, max(len(queries), 1), QUERIES_PER_PASS):
            chunk = slice(start, start + QUERIES_PER_PASS)
            with np.errstate(over="ignore", invalid="ignore"):
                if radii is not None:
                    limits[chunk] = radii[chunk] ** 2
                squared_reach = limits[chunk] if reach is None else reach[chunk] ** 2
                results.append(
                    self._search(queries[chunk], limits[chunk], squared_reach, slack)
                )
        return Matches(*map(np.concatenate, zip(*results)))

    def _leaf(self, cell: int) -> Leaf | None:
        return self._leaves.get(cell)

    def _search(
        self,
        queries: np.ndarray,
        limits: np.ndarray,
        squared_reach: np.ndarray,
        slack: float,
    ) -> Matches:
        """Search each query's own leaf, nearby leaves and then the rest, tightening the squared ``limits`` in place."""
        best, candidates = (
            Matches(np.zeros(len(queries), np.intp), np.empty(0, np.intp), np.empty(0)),
            [],
        )

        def collect_candidates(query_idx: np.ndarray, cells: np.ndarray) -> None:
            for cell, cell_query_idx in group_by_key(cells, query_idx):
                if leaf := self._leaf(cell):
                    candidates.extend(
                        leaf.shortlist(queries, cell_query_idx, limits, self.k)
                    )

        def merge_candidates() -> None:
            nonlocal best
            if candidates:
                best = self._nearest(
                    queries, best, *map(np.concatenate, zip(*candidates))
                )
                candidates.clear()
                has_k = best.counts == self.k
                limits[has_k] = np.fmin(
                    limits[has_k],
                    best.distances[np.cumsum(best.counts)[has_k] - 1] ** 2,
                )

        query_cells = self._cells.locate(queries)
        collect_candidates(np.arange(len(queries)), query_cells)
        query_idx, cells, lower_bounds = self._cells.within(
            queries, squared_reach / (1 + slack) ** 2
        )
        is_other_cell = cells != query_cells[query_idx]
        is_close = lower_bounds <= limits[query_idx] * _CLOSE_FRACTION
        collect_candidates(
            query_idx[is_other_cell & is_close], cells[is_other_cell & is_close]
        )
        merge_candidates()
        remaining = (
            is_other_cell
            & ~is_close
            & (lower_bounds <= limits[query_idx] * ROUNDING_TOLERANCE_FACTOR)
        )
        collect_candidates(query_idx[remaining], cells[remaining])
        merge_candidates()
        return best

    def _nearest(
        self,
        queries: np.ndarray,
        best: Matches,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
    ) -> Matches:
        """Merge new candidate pairs with the ``best`` matches so far and return the k nearest per query."""
        squared = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_TILE):
            tile = slice(start, start + _PAIRS_PER_TILE)
            diffs = queries.take(query_idx[tile], axis=0) - self._points.take(
                point_idx[tile], axis=0
            )
            squared[tile] = sum(np.square(diffs, out=diffs).T)
        query_idx = np.concatenate(
            [np.repeat(np.arange(len(queries)), best.counts), query_idx]
        )
        point_idx = np.concatenate([best.rows, point_idx])
        distances = np.concatenate([best.distances, np.sqrt(squared)])
        counts, top_k = k_nearest(
            query_idx, distances, self._ids[point_idx], len(queries), self.k
        )
        return Matches(counts, point_idx[top_k], distances[top_k])


def locality_order(queries: np.ndarray) -> np.ndarray:
    """Return indices that sort queries by spatial locality, so queries in the same pass search the same leaves."""
    return np.argsort(Cells.around(queries[::16], 64, 1).locate(queries), kind="stable")


def split_into_leaves(
    ids: np.ndarray, points: np.ndarray, k: int
) -> tuple[Cells, dict[int, np.ndarray]]:
    """Build a k-d tree over at most k copies of each point, and return it with the row indices of each cell."""
    rows = limit_duplicate_indices(ids, points, k)
    cells = Cells.around(candidates := points[rows], LEAF_POINTS, k)
    return cells, dict(group_by_key(cells.locate(candidates), rows))


def k_nearest(
    query_idx: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
    n_queries: int,
    k: int,
) -> tuple:
    """Select each query's top k candidates by distance, then id. Return per-query counts and the ordered indices."""
    order = np.argsort(distances)
    order = order[np.sort(query_idx[order] << 32 | np.arange(len(order))) & 0xFFFFFFFF]
    # Sorting on all three keys is slow, so only do it for tied candidates.
    sorted_distances = distances[order]
    sorted_queries = query_idx[order]
    ties = (sorted_distances[1:] == sorted_distances[:-1]) & (
        sorted_queries[1:] == sorted_queries[:-1]
    )
    tied = np.flatnonzero(np.append(ties, False) | np.append(False, ties))
    order[tied] = order[tied][
        np.lexsort((ids[order[tied]], sorted_distances[tied], sorted_queries[tied]))
    ]
    counts = np.bincount(query_idx, minlength=n_queries)
    return np.minimum(counts, k), order[concatenated_ranges(counts) < k]


def concatenated_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0..n-1`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def hash_points(points: np.ndarray) -> np.ndarray:
    """Return a cheap non-negative hash of each point. Exact duplicates have the same hash."""
    return (points.view(np.uint64).sum(axis=1) % np.uint64(1_000_000_007)).astype(
        np.int64
    )


def _indices_within_limits(scores: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return the flat indices of scores that do not exceed their row's limit.

    Matches are sparse, so the mask is bit-packed and zero bytes are skipped.
    """
    packed = ~np.packbits(scores > limits.astype(np.float32)[:, None])
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    indices = byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7)
    return indices[: np.searchsorted(indices, scores.size)]


def group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group values by key and return (key, values) pairs in ascending key order."""
    order = np.argsort(keys)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


def limit_duplicate_indices(ids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return row indices in id order, keeping only the k lowest ids in each group of duplicate points.

    Ties are broken by id, so the remaining duplicates can never be among the k nearest neighbours.
    """
    id_order = np.argsort(ids)
    _, buckets, bucket_sizes = np.unique(
        hash_points(points)[id_order], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(bucket_sizes[buckets] > k)
    _, groups, group_sizes = np.unique(
        points[id_order[candidates]], axis=0, return_inverse=True, return_counts=True
    )
    return np.delete(
        id_order,
        candidates[
            np.argsort(groups, kind="stable")[concatenated_ranges(group_sizes) >= k]
        ],
    )
