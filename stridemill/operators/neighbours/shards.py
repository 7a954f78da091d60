"""Spatial partitioning of a large point set into shards small enough for one task to search."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.functions.vectors import list_array, map_vectors, to_matrix
from stridemill.operators.neighbours.cells import Cells
from stridemill.operators.neighbours.index import hash_points
from stridemill.operators.sampling import in_bernoulli_sample

MIN_SHARD_SIZE = 1_024
EFFICIENT_SHARD_SIZE = 32_768
LARGEST_SHARD = 262_144
# Size limits for the sample collected to the driver and for the broadcast layout (44 bytes per cell).
LARGEST_SAMPLE = 250_000
MOST_CELLS = 4_000_000
SAMPLED_PER_CELL = 128


@dataclass(frozen=True)
class Shards:
    """Shard layout: cell ``c`` of the feature space is stored in shards ``first[c]`` to ``first[c + 1] - 1``.

    A cell has a single shard unless it could not be split down to the target size.
    """

    cells: Cells
    first: np.ndarray

    @classmethod
    def plan(
        cls, points: DataFrame, width: int, total: int, k: int, fixed_size: bool = False
    ) -> "Shards":
        """Build the layout from a sample of ``points`` (``id``, ``_vector``), with at least k points per cell.

        If the sample is too large to collect, a subsample defines coarse regions, each subdivided by its own task.
        Shards are sized for the available cores. With ``fixed_size`` they depend only on the points.
        """
        if fixed_size and fits_one_shard(total):
            return cls(Cells([], [], []), np.array([0, 1]))
        cores = points.sparkSession.sparkContext.defaultParallelism
        shard_size = LARGEST_SHARD if fixed_size else _shard_size(total / cores)
        per_cell = max(SAMPLED_PER_CELL, 3 * k)
        sample_rate = min(per_cell / shard_size, MOST_CELLS * per_cell / 2 / total, 1.0)
        driver_sample_rate = min(sample_rate, LARGEST_SAMPLE / total)

        def sample_vectors(fraction: float) -> DataFrame:
            return points.where(in_bernoulli_sample(fraction, "cells", "id")).select(
                "_vector"
            )

        build_cells = partial(_build_cells, width=width, per_cell=per_cell, k=k)
        cells, sample_counts = build_cells(sample_vectors(driver_sample_rate).toArrow())
        if driver_sample_rate < sample_rate:
            cells, sample_counts = _partition_regions(
                cells, sample_vectors(sample_rate), width, build_cells
            )
        shards_per_cell = np.maximum(
            np.rint(sample_counts / sample_rate / shard_size), 1
        ).astype(np.int64)
        return cls(cells, np.concatenate([[0], np.cumsum(shards_per_cell)]))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return each point's home shard, chosen among its cell's shards by hashing its coordinates."""
        cell = self.cells.locate(points)
        return self.first[cell] + hash_points(points) % (
            self.first[cell + 1] - self.first[cell]
        )

    def nearby(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard that may hold a match within a point's radius, with the row indices of those points."""
        for cell, rows in self.cells.visitors(points, radii**2):
            yield from (
                (shard, rows) for shard in range(self.first[cell], self.first[cell + 1])
            )


def fits_one_shard(n_points: int) -> bool:
    """Return whether ``n_points`` points fit in a single fixed-size shard."""
    return n_points <= LARGEST_SHARD


def _shard_size(points_per_core: float) -> float:
    """Choose a size giving about one shard per core for small inputs, and several for larger ones to balance load."""
    size = min(1.25 * points_per_core, max(points_per_core / 3, EFFICIENT_SHARD_SIZE))
    return min(max(size, MIN_SHARD_SIZE), LARGEST_SHARD)


def _build_cells(
    sample: pa.Table, width: int, per_cell: int, k: int
) -> tuple[Cells, np.ndarray]:
    """Build cells from a sample and count the distinct sampled points in each."""
    distinct = np.unique(to_matrix(sample["_vector"], width), axis=0)
    cells = Cells.around(distinct, per_cell, k)
    return cells, np.bincount(cells.locate(distinct), minlength=len(cells))


def _partition_regions(
    regions: Cells, sample: DataFrame, width: int, build_cells: Callable
) -> tuple[Cells, np.ndarray]:
    """Build cells from a large sample with one task per region, then merge the layouts."""

    def split_region(region_sample: pa.Table) -> pa.Table:
        cells, sample_counts = build_cells(region_sample)
        arrays = {
            "axis": cells.axis,
            "cut": cells.cut,
            "children": cells.children.ravel(),
            "sampled": sample_counts,
        }
        list_columns = {
            name: list_array([len(values)], values) for name, values in arrays.items()
        }
        return pa.table({"region": region_sample["region"][:1], **list_columns})

    assigned = sample.distinct().withColumn(
        "region", map_vectors(F.col("_vector"), width, regions.locate, "int")
    )
    schema = "region int, axis array<int>, cut array<double>, children array<int>, sampled array<bigint>"
    layouts = (
        assigned.groupBy("region")
        .applyInArrow(split_region, schema)
        .toArrow()
        .sort_by("region")
    )
    axes, split_values, children, sample_counts = (
        [entry.values.to_numpy() for entry in column] for column in layouts.columns[1:]
    )
    return regions.subdivided(
        list(map(Cells, axes, split_values, children))
    ), np.concatenate(sample_counts)
