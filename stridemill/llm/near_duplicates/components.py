"""Compute the connected components of a graph from its edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.llm.corpus import materialize

EDGES_SCHEMA = "node bigint, other bigint"
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return each ``node`` with the smallest reachable node id as its ``component``. Self-loops are dropped first.

    While the graph has more than ``task_edges`` edges, every node is contracted into its neighbour with the
    lowest random priority. Each round removes a constant fraction of the nodes, regardless of topology
    (Bögeholz, Brand and Todor, 2020). The remaining graph is resolved in a single task.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    edges = materialize(
        edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    if edges.count() <= task_edges:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _resolve_partition_components, "node bigint, component bigint"
            )
        )

    def priority_key(column: str):
        return F.struct(
            F.xxhash64(F.lit(depth), column).alias("priority"),
            F.col(column).alias("leader"),
        )

    def alias_leaders(endpoint: str) -> DataFrame:
        return leaders.toDF(endpoint, f"leader_of_{endpoint}")

    neighbours = (
        edges.union(edges.select("other", "node"))
        .groupBy("node")
        .agg(F.min(priority_key("other")).alias("best"))
    )
    leaders = materialize(
        neighbours.select(
            "node", F.least("best", priority_key("node"))["leader"].alias("leader")
        )
    )
    contracted = edges.join(alias_leaders("node"), "node").join(
        alias_leaders("other"), "other"
    )
    contracted = contracted.select(
        F.col("leader_of_node").alias("node"), F.col("leader_of_other").alias("other")
    )
    leader_labels = connected_components(contracted, task_edges, depth + 1).toDF(
        "leader", "label"
    )
    node_labels = leaders.join(leader_labels, "leader", "left").select(
        "node", F.coalesce("label", "leader").alias("label")
    )
    component_ids = node_labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        node_labels.join(materialize(component_ids), "label").select(
            "node", "component"
        )
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in an edge list and the smallest id in each node's component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return node_ids, node_ids[parents]


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        components = local_connected_components(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch(list(components), ["node", "component"])
