"""Aggregation helpers: single-scan column summaries and zero-filled crosstabs."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.frames import broadcast_if_small, null_safe_join
from stridemill.functions.numeric import array_of, quoted, string
from stridemill.workspace import materialize

LABELS_PER_BLOCK = 1_000


def summarize_columns(
    rows: DataFrame,
    columns: Sequence[str],
    name: str,
    build_aggregates: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a single wide aggregation and unpivot it to one row per group and column.

    ``build_aggregates`` takes a column name and returns SQL expressions keyed by output column.
    ``name`` is the output column that holds the source column's name.
    """

    def build_struct_sql(column: str) -> str:
        fields = {name: string(column), **build_aggregates(column)}
        return f"struct({', '.join(f'{value} AS {quoted(field)}' for field, value in fields.items())})"

    wide = rows.groupBy(*by).agg(
        F.expr(array_of(map(build_struct_sql, columns))).alias("_entries")
    )
    return wide.select(*by, F.inline("_entries"))


def count_by(rows: DataFrame, *keys: str, weight: str | None = None) -> DataFrame:
    """Group by ``keys`` and return ``n``: the row count, or the sum of ``weight`` if given."""
    return rows.groupBy(*keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )


def distinct_labels(rows: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct values of ``label_col``."""
    return rows.select(label_col).distinct()


def crosstab(
    rows: DataFrame,
    low_cardinality_col: str,
    high_cardinality_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return a long-format contingency table of counts ``n``, with 0 for unobserved combinations.

    Neither column has a cardinality limit. Values of ``low_cardinality_col`` are hashed into blocks
    of bounded size, and every block is exploded for each value of ``high_cardinality_col``.
    """
    counts = materialize(
        count_by(rows, low_cardinality_col, high_cardinality_col, weight=weight)
    )
    labels = distinct_labels(counts, low_cardinality_col)
    n_labels = labels.count()
    n_blocks = max(1, math.ceil(n_labels / LABELS_PER_BLOCK))
    blocks = labels.groupBy(
        F.pmod(F.hash(low_cardinality_col), F.lit(n_blocks)).alias("_block")
    ).agg(F.collect_list(F.struct(low_cardinality_col)).alias("_labels"))
    cells = (
        distinct_labels(counts, high_cardinality_col)
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .join(broadcast_if_small(blocks, n_labels), "_block")
        .select(F.inline("_labels"), high_cardinality_col)
    )
    return null_safe_join(
        cells, counts, [low_cardinality_col, high_cardinality_col], "left"
    ).fillna(0, "n")
