"""Assign rows to cluster centres using native column expressions, without a shuffle or Python UDF."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.errors import IncompleteModelError
from stridemill.frames import with_pushdown_barrier, with_expressions
from stridemill.functions.numeric import INFINITY, array_of, squared_distance
from stridemill.layout import CLUSTER_ID, SCALED_FEATURES

Centres = Mapping[int, Sequence[float]]
"""Centre coordinates keyed by cluster id."""

MAX_CLUSTERS = 1_000


def with_nearest_centre(
    df: DataFrame,
    centres: Centres,
    columns: Sequence[str] = SCALED_FEATURES,
    name: str = CLUSTER_ID,
) -> DataFrame:
    """Add the id of the nearest centre (the lowest on ties) and the squared distance to it, ``sq_distance``.

    ``sq_distances`` holds the squared distances to all centres, ordered by cluster id.
    """
    if not centres:
        raise IncompleteModelError("there are no centres to assign readings to")
    cluster_ids = sorted(centres)
    distances = [squared_distance(columns, centres[i]) for i in cluster_ids]
    # Referencing each distance twice makes Spark codegen emit a separate method for it. When inlined, a dozen
    # distances exceed the JVM's method size limit for JIT compilation and run ten times slower.
    distances_df = with_expressions(
        df,
        {
            "sq_distances": array_of(distances),
            "sq_distance": f"least({', '.join(distances)}, {INFINITY})",
        },
    )
    position = "int(array_position(sq_distances, sq_distance))"
    return with_pushdown_barrier(
        distances_df,
        {
            name: F.expr(
                f"get({array_of(f'{i}L' for i in cluster_ids)}, {position} - 1)"
            )
        },
    )


def with_grand_total(
    per_cluster_df: DataFrame, value_column: str, name: str
) -> DataFrame:
    """Add the sum of ``value_column`` over all rows. The input size should be bounded by the number of clusters."""
    aggregated_df = per_cluster_df.agg(
        F.collect_list(F.struct("*")).alias("_rows"), F.sum(value_column).alias(name)
    )
    return aggregated_df.select(F.inline("_rows"), name)


def within_cluster_cost(assigned_df: DataFrame) -> DataFrame:
    """Return each cluster's row count ``n`` and ``wssse`` (sum of ``sq_distance``), plus ``total_wssse``."""
    costs = assigned_df.groupBy(CLUSTER_ID).agg(
        F.count("*").alias("n"), F.sum("sq_distance").alias("cost")
    )
    return with_grand_total(costs, "cost", "total").selectExpr(
        CLUSTER_ID, "n", "round(cost, 2) AS wssse", "round(total, 2) AS total_wssse"
    )
