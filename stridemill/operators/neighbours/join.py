"""K-nearest-neighbour join that avoids a cross join.

If the row count shows that the point set is small, it is broadcast and the queries are searched in place.
A large one is spatially partitioned (after Lu, Shen, Chen and Ooi, VLDB 2012), and each shard is indexed
and written once. Queries are shuffled once, to their home shard, which gives an upper bound on their k-th
distance. The same task then reads the leaves of other shards that lie within that bound, one shard at a
time. The number of such shards grows with the table, so neither queries nor matches are shuffled per shard.

Two kinds of skew are handled. Among duplicate points only the k lowest ids can be returned as
neighbours, so the rest are dropped both before and after the shuffle. The queries of a hot shard
are split across several tasks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from stridemill.frames import repartition_if_small
from stridemill.functions.numeric import quoted
from stridemill.functions.vectors import list_array, map_points, to_matrix, vector
from stridemill.layout import FEATURES, READING_ID
from stridemill.operators.neighbours.index import (
    QUERIES_PER_PASS,
    Matches,
    PointIndex,
    locality_order,
    concatenated_ranges,
)
from stridemill.operators.neighbours.shards import Shards, fits_one_shard
from stridemill.operators.neighbours.stored import (
    open_shard,
    tie_break_keys,
    drop_excess_duplicates,
    write_shard,
)
from stridemill.sources import files
from stridemill.workspace import materialize_columns, scratch_path

# About 60 MB with 16 features, index included.
BROADCAST_POINTS = 250_000
MIN_QUERIES_PER_TASK = 20_000
MOST_QUERIES_PER_TASK = 40_000
# Above this many search tasks, each Spark partition runs several of them sequentially.
MOST_PARTITIONS = 100_000


def with_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int = 20,
    columns: Sequence[str] = FEATURES,
    *,
    query_id: str = READING_ID,
    point_id: str = READING_ID,
    keep: Sequence[str] | None = None,
    carry: Sequence[str] = (),
    exclude_self: bool = False,
    slack: float = 0.0,
    broadcast_limit: int = BROADCAST_POINTS,
    n_points: int | None = None,
) -> DataFrame:
    """Add ``neighbours``: the k nearest points as structs of ``distance``, ``id`` and the ``carry`` columns.

    Neighbours are ordered by Euclidean distance, then id. Features must be finite, and ids unique integers.
    ``exclude_self`` excludes the point with the same id as the query. A positive ``slack`` trades
    accuracy for speed: regions beyond ``1 / (1 + slack)`` of the k-th distance are pruned.
    Even then the result depends only on the data, not on the cluster or on ``broadcast_limit``.
    ``keep`` selects the query columns to return alongside the id. Passing ``n_points`` avoids a count.
    """
    if k < 1:
        raise ValueError("k must be positive")
    point_set = PointSet.of(
        points,
        k + exclude_self,
        columns,
        point_id,
        carry,
        slack,
        broadcast_limit,
        n_points,
    )
    passthrough_columns = queries.drop(query_id).columns if keep is None else keep
    output_columns = queries.columns if keep is None else [query_id, *keep]
    return point_set.search(
        queries, k, query_id, passthrough_columns, exclude_self
    ).select(*output_columns, "neighbours")


def knn_join(
    queries: DataFrame,
    points: DataFrame,
    k: int = 20,
    columns: Sequence[str] = FEATURES,
    query_id: str = READING_ID,
    **options,
) -> DataFrame:
    """Return one row per query and neighbour: the query's id, ``rank_no``, ``neighbor_id`` and ``distance``.

    ``options`` are passed to :func:`with_neighbours`.
    """
    neighbours = with_neighbours(
        queries, points, k, columns, query_id=query_id, keep=(), **options
    )
    # Explode an expression rather than a column so that Spark does not infer a filter that reruns the search.
    ranked = neighbours.select(query_id, F.posexplode(F.slice("neighbours", 1, k)))
    return ranked.select(
        query_id,
        (F.col("pos") + 1).alias("rank_no"),
        F.col("col.id").alias("neighbor_id"),
        "col.distance",
    )


class Summary(NamedTuple):
    """An aggregate of each query's k neighbours, computed in tasks from one (n_queries, k) matrix per field."""

    name: str
    of: Callable[[dict[str, np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class PointSet:
    """Points prepared for repeated searches. They are stored in shards unless they can be broadcast."""

    rows: DataFrame
    columns: Sequence[str]
    slack: float
    shards: Shards | None
    _files: dict[int, dict[int, str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        points: DataFrame,
        max_neighbours: int,
        columns: Sequence[str] = FEATURES,
        point_id: str = READING_ID,
        carry: Sequence[str] = (),
        slack: float = 0.0,
        broadcast_limit: int = BROADCAST_POINTS,
        n_points: int | None = None,
    ) -> "PointSet":
        """Prepare for searches of up to ``max_neighbours`` neighbours, counting any self-match to be excluded."""
        if slack < 0:
            raise ValueError("slack must not be negative")
        n_points = points.count() if n_points is None else n_points
        rows = points.select(
            F.col(point_id).cast("bigint").alias("id"),
            *carry,
            vector(columns).alias("_vector"),
        )
        if not n_points or cls.is_broadcast(n_points, slack, broadcast_limit):
            return cls(rows, columns, slack, None)
        shards = Shards.plan(
            rows, len(columns), n_points, max_neighbours, fixed_size=slack > 0
        )
        return cls(rows, columns, slack, shards)

    @staticmethod
    def is_broadcast(n_points: int, slack: float, broadcast_limit: int) -> bool:
        """Return whether to broadcast. With slack, pruning depends on the sharding, so the set must fit one shard."""
        return n_points <= broadcast_limit and (not slack or fits_one_shard(n_points))

    def carrying(self, attributes: DataFrame) -> "PointSet":
        """Return a copy with the same shard layout and the columns of ``attributes`` joined on ``id``."""
        return replace(self, rows=materialize_columns(self.rows.join(attributes, "id")))

    def search(
        self,
        queries: DataFrame,
        k: int,
        query_id: str = READING_ID,
        keep: Sequence[str] = (),
        exclude_self: bool = False,
        summary: Summary | None = None,
    ) -> DataFrame:
        """Return each query's id and ``keep`` columns with its ``neighbours``, or with their ``summary``.

        A sharded search reads ``queries`` twice.
        """
        neighbour_schema = StructType(
            [StructField("distance", DoubleType()), *self.rows.drop("_vector").schema]
        ).toNullable()
        search = _Search(
            k,
            len(self.columns),
            query_id,
            neighbour_schema,
            exclude_self,
            self.slack,
            summary,
        )
        if not self.shards:
            queries = queries.select(
                query_id, *keep, vector(self.columns).alias("_vector")
            )
            return _broadcast_join(queries, self.rows, search).drop("_vector")
        if search.wanted not in self._files:
            self._files[search.wanted] = _write_shards(
                self.rows, self.shards, search.width, search.wanted
            )
        return _partitioned_join(
            queries,
            [query_id, *keep],
            self.columns,
            self.shards,
            self._files[search.wanted],
            search,
        )


@dataclass(frozen=True)
class _Search:
    """The parameters of a join, with the steps that its tasks apply to Arrow data."""

    k: int
    width: int
    query_id: str
    entry: StructType
    exclude_self: bool
    slack: float
    summary: Summary | None

    @property
    def output(self) -> StructField:
        """The schema field of the result column."""
        if self.summary:
            return StructField(self.summary.name, DoubleType())
        return StructField("neighbours", ArrayType(self.entry))

    @property
    def wanted(self) -> int:
        """The number of neighbours to fetch: k, plus one if the self-match will be dropped afterwards."""
        return self.k + self.exclude_self

    def index(self, points: pa.Table) -> PointIndex:
        """Build an index of the given points."""
        return PointIndex(
            points["id"].to_numpy(),
            to_matrix(points["_vector"], self.width),
            self.wanted,
        )

    def lists(self, matches: Matches, points: pa.Table) -> pa.ListArray:
        """Convert each query's matches to a list of neighbour structs."""
        values = [
            points[name].combine_chunks().take(matches.rows)
            for name in self.entry.names[1:]
        ]
        return list_array(
            matches.counts,
            pa.StructArray.from_arrays([matches.distances, *values], self.entry.names),
        )

    def finished(
        self, neighbours: pa.ListArray, ids: pa.Array | pa.ChunkedArray | None
    ) -> pa.ListArray:
        """If ``exclude_self`` is set, drop self-matches and truncate each list to k neighbours."""
        if not self.exclude_self:
            return neighbours
        entries = neighbours.flatten()
        query_indices = neighbours.value_parent_indices().to_numpy()
        non_self = np.flatnonzero(
            entries.field("id").to_numpy() != ids.to_numpy()[query_indices]
        )
        counts = np.bincount(query_indices[non_self], minlength=len(neighbours))
        return list_array(
            np.minimum(counts, self.k),
            entries.take(non_self[concatenated_ranges(counts) < self.k]),
        )

    def result(
        self, neighbours: pa.ListArray, ids: pa.Array | pa.ChunkedArray | None
    ) -> pa.Array:
        """Build the output column from complete neighbour lists: the neighbours, or their summary."""
        neighbours = self.finished(neighbours, ids)
        if not self.summary:
            return neighbours
        fields = (
            values.to_numpy().reshape(len(neighbours), self.k)
            for values in neighbours.flatten().flatten()
        )
        return pa.array(self.summary.of(dict(zip(self.entry.names, fields))))

    def across_shards(
        self,
        vectors: np.ndarray,
        shards: Shards,
        paths: Mapping[int, str],
        ids: pa.ChunkedArray | None = None,
    ) -> pa.Array:
        """Search the queries' home shard, then the other shards within their search radii.

        All queries must share one home shard. Their ``ids`` are required only if ``exclude_self`` is set.
        """
        top_k = _TopKNeighbours(len(vectors), self.wanted)

        def search_shard(
            shard: int, rows: np.ndarray, pruning_radii: np.ndarray | None
        ) -> None:
            if shard not in paths:
                return
            with open_shard(paths[shard], self.width, self.wanted) as index:
                for batch_rows in _split_into_passes(rows):
                    batch_pruning_radii = (
                        None if pruning_radii is None else pruning_radii[batch_rows]
                    )
                    matches = index.search(
                        vectors[batch_rows],
                        top_k.radii[batch_rows],
                        self.slack,
                        batch_pruning_radii,
                    )
                    if len(matches.rows):
                        top_k.add(batch_rows, matches, index.attributes)

        def build_result(rows: np.ndarray) -> pa.Array:
            return self.result(
                top_k.lists(rows, self.entry.names),
                ids.take(rows) if self.exclude_self else None,
            )

        (home_shard,), all_rows = shards.home(vectors[:1]), np.arange(len(vectors))
        search_shard(home_shard, all_rows, None)
        initial_radii = top_k.radii.copy()
        for shard, rows in shards.nearby(vectors, initial_radii / (1 + self.slack)):
            if shard != home_shard:
                # With slack, pruning must not depend on the order in which shards are searched.
                search_shard(shard, rows, initial_radii if self.slack else None)
        return pa.concat_arrays(list(map(build_result, _split_into_passes(all_rows))))


def _split_into_passes(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(QUERIES_PER_PASS, len(rows), QUERIES_PER_PASS))


class _TopKNeighbours:
    """The k nearest points found so far, as matrices with one row per query.

    Each candidate is stored as a distance and an offset into the point attributes, which the queries of a pass share.
    """

    def __init__(self, n_queries: int, k: int):
        # Empty slots hold NaN, which sorts after every distance.
        self._distances = np.full((n_queries, k), np.nan)
        self._places = np.zeros((n_queries, k), np.int32)
        self._attributes: list[pa.RecordBatch] = []
        self.radii = np.full(n_queries, np.inf)

    def add(
        self,
        query_rows: np.ndarray,
        matches: Matches,
        get_attributes: Callable[[np.ndarray], pa.RecordBatch],
    ) -> None:
        """Merge the matches of the given queries and tighten their ``radii``. ``get_attributes`` looks up matched rows."""
        k = self._distances.shape[1]
        n_buffered = sum(map(len, self._attributes))
        matched_rows, offsets = np.unique(matches.rows, return_inverse=True)
        self._attributes.append(get_attributes(matched_rows))
        query_rows, counts = (
            query_rows[matches.counts > 0],
            matches.counts[matches.counts > 0],
        )
        is_new = np.arange(counts.max()) < counts[:, None]

        def append_padded(
            current: np.ndarray, new: np.ndarray, fill_value: float
        ) -> np.ndarray:
            padded = np.full(is_new.shape, fill_value, current.dtype)
            padded[is_new] = new
            return np.hstack([current[query_rows], padded])

        distances = append_padded(self._distances, matches.distances, np.nan)
        attribute_rows = append_padded(self._places, n_buffered + offsets, 0)
        order = np.argsort(distances, axis=1, kind="stable")
        sorted_distances = np.take_along_axis(distances, order[:, : k + 1], axis=1)
        has_ties = (sorted_distances[:, 1:] == sorted_distances[:, :-1]).any(axis=1)
        if has_ties.any():
            order[has_ties] = np.lexsort(
                (
                    tie_break_keys(self._held()["id"])[attribute_rows[has_ties]],
                    distances[has_ties],
                ),
                axis=1,
            )
        for current, merged in (
            (self._distances, distances),
            (self._places, attribute_rows),
        ):
            current[query_rows] = np.take_along_axis(merged, order[:, :k], axis=1)
        self.radii[query_rows] = np.fmin(self._distances[query_rows, -1], np.inf)
        if n_buffered > 2 * self._places.size:
            self._drop_displaced()

    def lists(self, query_rows: np.ndarray, field_names: Sequence[str]) -> pa.ListArray:
        """Return the neighbours of the given queries as structs of distance and point attributes."""
        distances = self._distances[query_rows]
        filled = ~np.isnan(distances)
        attributes = self._held().take(self._places[query_rows][filled])
        entries = pa.StructArray.from_arrays(
            [distances[filled], *attributes.columns], field_names
        )
        return list_array(filled.sum(axis=1), entries)

    def _held(self) -> pa.RecordBatch:
        if len(self._attributes) > 1:
            self._attributes = [pa.concat_batches(self._attributes)]
        return self._attributes[0]

    def _drop_displaced(self) -> None:
        filled = ~np.isnan(self._distances)
        referenced_rows, self._places[filled] = np.unique(
            self._places[filled], return_inverse=True
        )
        self._attributes = [self._held().take(referenced_rows)]


def _broadcast_join(
    queries: DataFrame, points: DataFrame, search: _Search
) -> DataFrame:
    table = points.toArrow()
    index = search.index(table)
    attributes = table.drop_columns("_vector")

    @F.arrow_udf(search.output.dataType)
    def find_neighbours(vectors: pa.Array, ids: pa.Array) -> pa.Array:
        matches = index.search(to_matrix(vectors, search.width), slack=search.slack)
        return search.result(search.lists(matches, attributes), ids)

    return repartition_if_small(queries, search.query_id).withColumn(
        search.output.name, find_neighbours("_vector", search.query_id)
    )


def _write_shards(
    points: DataFrame, shards: Shards, width: int, k: int
) -> dict[int, str]:
    """Shuffle the points by shard, write each shard's index to shared storage, and return the paths by shard."""
    output_dir = files.make_folder(
        points.sparkSession, scratch_path(points.sparkSession, "shards")
    )
    files.remove_at_exit(points.sparkSession, output_dir)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pruned = drop_excess_duplicates(batch, width, k)
            yield pruned.append_column(
                "_task",
                pa.array(shards.home(to_matrix(pruned["_vector"], width)), pa.int32()),
            )

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        path = write_shard(
            (batch.drop_columns("_task") for batch in batches), output_dir, width, k
        )
        _release_unused_memory()
        yield pa.record_batch({"shard": [key[0].as_py()], "path": [path]})

    assigned = points.mapInArrow(
        assign_shards, StructType([*points.schema, StructField("_task", IntegerType())])
    )
    return dict(
        _group_by_task(assigned, int(shards.first[-1]))
        .applyInArrow(write_group, "shard bigint, path string")
        .collect()
    )


def _partitioned_join(
    queries: DataFrame,
    kept: Sequence[str],
    columns: Sequence[str],
    shards: Shards,
    paths: Mapping[int, str],
    search: _Search,
) -> DataFrame:
    """Split each shard's queries into tasks of bounded size, each of which runs the full search for its queries."""
    shard_counts = (
        queries.groupBy(map_points(columns, shards.home, "bigint").alias("shard"))
        .count()
        .toArrow()
    )
    queries_per_shard = np.bincount(
        shard_counts["shard"].to_numpy(),
        shard_counts["count"].to_numpy(),
        shards.first[-1],
    )
    n_tasks = np.ceil(
        np.maximum(queries_per_shard, 1)
        / _queries_per_task(queries.sparkSession, queries_per_shard.sum())
    ).astype(int)
    task_offsets = np.cumsum(n_tasks) - n_tasks

    @F.arrow_udf("int")
    def assign_task(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
        home_shards = shards.home(to_matrix(vectors, search.width))
        return pa.array(
            task_offsets[home_shards] + hashes.to_numpy() % n_tasks[home_shards],
            pa.int32(),
        )

    # Reuse feature columns that are already passed through, so they are shuffled only once.
    dtypes = dict(queries.dtypes)
    features = [
        name if name in kept and dtypes.get(name) == "double" else f"_x{i}"
        for i, name in enumerate(columns)
    ]
    cast_features = (
        F.col(quoted(name)).cast("double").alias(alias)
        for name, alias in zip(columns, features)
        if alias != name
    )
    assigned = queries.select(
        *map(quoted, kept),
        *cast_features,
        assign_task(vector(columns), F.hash(search.query_id)).alias("_task"),
    )

    def find_neighbours(query_table: pa.Table) -> pa.Table:
        vectors = np.column_stack([query_table[name].to_numpy() for name in features])
        order = locality_order(vectors)
        query_table, vectors = query_table.select(kept).take(order), vectors[order]
        result = search.across_shards(
            vectors, shards, paths, query_table[search.query_id]
        )
        _release_unused_memory()
        return query_table.append_column(search.output.name, result)

    schema = StructType([*assigned.schema[: len(kept)], search.output]).toNullable()
    return _group_by_task(assigned, int(n_tasks.sum())).applyInArrow(
        find_neighbours, schema
    )


def _queries_per_task(spark: SparkSession, n_queries: int) -> float:
    target_size = n_queries / spark.sparkContext.defaultParallelism / 2
    return min(max(target_size, MIN_QUERIES_PER_TASK), MOST_QUERIES_PER_TASK)


def _group_by_task(rows: DataFrame, n_tasks: int) -> GroupedData:
    return rows.repartitionById(min(n_tasks, MOST_PARTITIONS), "_task").groupBy("_task")


def _release_unused_memory() -> None:
    """Release unused Arrow memory so that idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
