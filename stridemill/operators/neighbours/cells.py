"""A k-d tree that partitions feature space into cells with similar point counts."""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.typing import ArrayLike

# Prevents rounding error in the running lower bound from pruning a cell exactly at the search radius.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12
_SPREAD_SAMPLE_SIZE = 512


class Cells:
    """Array-backed k-d tree whose leaves are cells.

    Split ``i`` sends values <= ``cut[i]`` on ``axis[i]`` to ``children[i, 0]`` and the rest to ``children[i, 1]``.
    Split 0 is the root, and a negative child ``c`` encodes cell id ``~c``.
    """

    def __init__(self, axis: ArrayLike, cut: ArrayLike, children: ArrayLike):
        self.axis = np.asarray(axis, np.int32)
        self.cut = np.asarray(cut, np.float64)
        self.children = np.asarray(children, np.int32).reshape(-1, 2)
        self._lo, self._hi = self._own_ranges()

    @classmethod
    def around(cls, points: np.ndarray, max_points: int, min_points: int) -> "Cells":
        """Build a tree by splitting cells larger than ``max_points`` at the median.

        A cell is split only if both sides would have at least ``min_points`` points.
        """
        axes, cuts, children, n_cells = [], [], [], 0
        stack = [(points, [0], 0)]
        while stack:
            node_points, parent, side = stack.pop()
            split = (
                _median_split(node_points, min_points)
                if len(node_points) > max_points
                else None
            )
            if split is None:
                parent[side], n_cells = ~n_cells, n_cells + 1
                continue
            parent[side] = len(children)
            axes.append(split[0])
            cuts.append(split[1])
            children.append([0, 0])
            is_right = node_points[:, axes[-1]] > cuts[-1]
            stack += [
                (node_points[is_right], children[-1], 1),
                (node_points[~is_right], children[-1], 0),
            ]
        return cls(axes, cuts, children)

    def subdivided(self, subtrees: Sequence["Cells"]) -> "Cells":
        """Return a new tree with each cell replaced by the corresponding subtree."""
        split_offsets = np.cumsum(
            [len(self.cut), *(len(subtree.cut) for subtree in subtrees)]
        )
        cell_offsets = np.cumsum([0, *map(len, subtrees)])
        roots = np.where(
            np.diff(split_offsets) > 0, split_offsets[:-1], ~cell_offsets[:-1]
        )
        children = [
            np.where(
                self.children < 0, roots[~np.minimum(self.children, -1)], self.children
            )
        ]
        for subtree, split_offset, cell_offset in zip(
            subtrees, split_offsets, cell_offsets
        ):
            children.append(
                np.where(
                    subtree.children < 0,
                    subtree.children - cell_offset,
                    subtree.children + split_offset,
                )
            )
        trees = [self, *subtrees]
        axes = np.hstack([tree.axis for tree in trees])
        cuts = np.hstack([tree.cut for tree in trees])
        return Cells(axes, cuts, np.vstack(children))

    def __len__(self) -> int:
        return len(self.cut) + 1

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        rows, cells, _ = self.within(points, np.full(len(points), -1.0))
        cell_ids = np.empty(len(points), np.int32)
        cell_ids[rows] = cells
        return cell_ids

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point index, cell id, squared distance) arrays for cells containing a point or within its radius."""
        rows = np.arange(len(points))
        nodes = np.full(len(points), 0 if len(self.cut) else ~0, np.int32)
        bounds = np.zeros(len(points))
        results = []
        while True:
            is_leaf = nodes < 0
            results.append((rows[is_leaf], ~nodes[is_leaf], bounds[is_leaf]))
            if is_leaf.any():
                rows = rows[~is_leaf]
                nodes = nodes[~is_leaf]
                bounds = bounds[~is_leaf]
            if not len(rows):
                return tuple(map(np.concatenate, zip(*results)))
            side, far_bounds = self._sides(points, rows, nodes, bounds)
            crossing = np.flatnonzero(
                far_bounds <= squared_radii[rows] * ROUNDING_TOLERANCE_FACTOR
            )
            nodes = np.concatenate(
                [
                    self.children[nodes, side],
                    self.children[nodes[crossing], 1 - side[crossing]],
                ]
            )
            rows = np.concatenate([rows, rows[crossing]])
            bounds = np.concatenate([bounds, far_bounds[crossing]])

    def visitors(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the matches of :meth:`within` as (cell id, point indices), without holding all pairs in memory."""
        stack = [
            (0 if len(self.cut) else ~0, np.arange(len(points)), np.zeros(len(points)))
        ]
        while stack:
            node, rows, bounds = stack.pop()
            if node < 0:
                yield ~node, rows
                continue
            side, far_bounds = self._sides(points, rows, node, bounds)
            crossing = far_bounds <= squared_radii[rows] * ROUNDING_TOLERANCE_FACTOR
            for is_near_side, child in zip(
                (side == 0, side == 1), self.children[node].tolist()
            ):
                if (should_visit := is_near_side | crossing).any():
                    stack.append(
                        (
                            child,
                            rows[should_visit],
                            np.where(is_near_side, bounds, far_bounds)[should_visit],
                        )
                    )

    def _sides(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray | int,
        bounds: np.ndarray,
    ) -> tuple:
        """Return the side of the split each point falls on and its squared distance to the far child's bounding box."""
        values = points[rows, self.axis[nodes]]
        cut_dist = values - self.cut[nodes]
        box_dist = values - np.clip(values, self._lo[nodes], self._hi[nodes])
        with np.errstate(over="ignore", invalid="ignore"):
            return (cut_dist > 0).astype(np.intp), np.fmax(
                bounds + (cut_dist - box_dist) * (cut_dist + box_dist), bounds
            )

    def _own_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each internal node's lower and upper bounds along its split axis, as set by its ancestors."""
        internal_slots = np.flatnonzero(self.children.ravel() >= 0)
        parent_slots = np.zeros(len(self.cut), np.intp)
        parent_slots[self.children.ravel()[internal_slots]] = internal_slots
        lo = np.full(len(self.cut), -np.inf)
        hi = np.full(len(self.cut), np.inf)
        splits = ancestors = np.arange(1, len(self.cut))
        while len(splits):
            ancestors, side = np.divmod(parent_slots[ancestors], 2)
            cut = np.where(
                self.axis[ancestors] == self.axis[splits], self.cut[ancestors], np.nan
            )
            lo[splits] = np.fmax(lo[splits], np.where(side == 1, cut, np.nan))
            hi[splits] = np.fmin(hi[splits], np.where(side == 0, cut, np.nan))
            splits = splits[ancestors > 0]
            ancestors = ancestors[ancestors > 0]
        return lo, hi


def _median_split(points: np.ndarray, min_points: int) -> tuple[int, float] | None:
    """Return (axis, median) for the highest-variance axis that leaves at least ``min_points`` per side, or None."""
    for axis in np.argsort(
        -points[:: 1 + len(points) // _SPREAD_SAMPLE_SIZE].var(axis=0), kind="stable"
    ):
        values = points[:, axis]
        median = np.median(values)
        for cut in (median, np.nextafter(median, -np.inf)):
            if (
                min_points
                <= np.count_nonzero(values <= cut)
                <= len(values) - min_points
            ):
                return int(axis), float(cut)
    return None
