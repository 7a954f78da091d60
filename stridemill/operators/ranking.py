"""Row numbers, running totals and percentages that avoid processing a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridemill.frames import null_safe_join, create_local_dataframe
from stridemill.functions.numeric import percent
from stridemill.workspace import materialize

# Maximum group size to sort in a single task.
WINDOW_ROWS = 200_000

Ordering = Sequence[Column | str]


def max_group_size(rows: DataFrame, by: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return rows.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def fits_window(group_bound: float | None) -> bool:
    """Return whether groups are known to be small enough for one task to sort."""
    return group_bound is not None and group_bound <= WINDOW_ROWS


def with_running_total(
    rows: DataFrame,
    weight: Column,
    order_by: Ordering,
    by: Sequence[str] = (),
    group_bound: float | None = None,
) -> DataFrame:
    """Sum the count ``weight`` per group: ``running_total`` up to the current row, ``group_total`` over all rows.

    ``order_by`` must have no ties within a group. A plain window is used when ``group_bound`` shows
    that all groups are small. Otherwise the rows are range-partitioned, each partition is summed
    independently, and the group's subtotals from other partitions are added as offsets.
    """
    if fits_window(group_bound):
        return _windowed_totals(rows, weight, order_by, by)

    keys = [*by, "_slice"]
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offsets = _slice_offsets(
        partitioned.groupBy(*keys).agg(F.sum(weight).alias("_own")), by
    )
    return (
        null_safe_join(
            _windowed_totals(partitioned, weight, order_by, keys),
            F.broadcast(offsets),
            keys,
            "left",
        )
        .withColumn("running_total", F.expr("running_total + coalesce(_earlier, 0)"))
        .withColumn("group_total", F.expr("group_total + coalesce(_others, 0)"))
        .drop("_slice", "_earlier", "_others")
    )


def _windowed_totals(
    rows: DataFrame, weight: Column, order_by: Ordering, by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    frame_start = Window.unboundedPreceding
    frame_ends = {
        "running_total": Window.currentRow,
        "group_total": Window.unboundedFollowing,
    }
    return rows.withColumns(
        {
            name: F.sum(weight).over(window.rowsBetween(frame_start, end))
            for name, end in frame_ends.items()
        }
    )


def _slice_offsets(subtotals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum each group's ``_own`` subtotals over preceding partitions (``_earlier``) and all other ones (``_others``).

    Only a partition's first and last groups can span partitions, so this returns at most two rows per partition.
    """
    if by:
        totals = _windowed_totals(subtotals, F.col("_own"), ["_slice"], by)
    else:
        partition_sums = dict(sorted(subtotals.collect()))
        rows = zip(
            partition_sums,
            partition_sums.values(),
            accumulate(partition_sums.values()),
            repeat(sum(partition_sums.values())),
        )
        schema = "_slice int, _own bigint, running_total bigint, group_total bigint"
        totals = create_local_dataframe(subtotals.sparkSession, rows, schema)
    offsets = (
        F.expr("running_total - _own AS _earlier"),
        F.expr("group_total - _own AS _others"),
    )
    return totals.where("group_total != _own").select(*by, "_slice", *offsets)


def with_row_number(
    rows: DataFrame,
    name: str,
    order_by: Ordering,
    by: Sequence[str] = (),
    group_bound: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1. Group sizes are counted unless ``group_bound`` is given."""
    if by and group_bound is None:
        group_bound = max_group_size(rows, by)
    numbered = with_running_total(rows, F.lit(1), order_by, by, group_bound)
    return numbered.withColumnRenamed("running_total", name).drop("group_total")


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    n: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group with their rank. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(name, rank).where(F.col(name) <= n)


def first_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, by, order_by, 1, "_rank").drop("_rank")


def with_percentage(
    counts: DataFrame, count: str = "n", name: str = "pct"
) -> DataFrame:
    """Add each count's percentage of the total. The total reuses the shuffle that produced the counts."""
    total = counts.agg(F.sum(count)).scalar()
    return (
        counts.withColumn("_all", total)
        .withColumn(name, F.expr(percent(count, "_all")))
        .drop("_all")
    )
