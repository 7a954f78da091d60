"""Exact quantiles of many columns at any scale, overall or per group.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Here a first scan
sketches a sample of each column and brackets every target rank (after Floyd and Rivest, 1975). A
second scan counts each distinct value inside the brackets and counts the rest in bulk, so under one
percent of the data is shuffled. The sketch affects only performance, not correctness: a bracket that
misses its target rank is detected and widened.

A quantile is interpolated linearly at position ``p * (n - 1)``. Null and non-finite values are ignored.
"""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.frames import broadcast_if_small, input_bytes, null_safe_join
from stridemill.functions.numeric import INFINITY, array_of, is_finite, number, quoted
from stridemill.functions.vectors import vector
from stridemill.operators.ranking import with_running_total
from stridemill.operators.summaries import count_by
from stridemill.workspace import materialize

# Groups up to this size are sorted directly.
MAX_SORTED_GROUP_ROWS = 100_000
BRACKET_ERROR = 0.002
# Bracket half-widths in normalized rank, tried in order. The last one covers every value.
BRACKET_MARGINS = (BRACKET_ERROR, 0.02, 1.0)
MIN_RANK_ERROR = 0.0002
# A single task merges the per-partition sketches, so cap their number.
_MAX_SKETCHES = 8_000

# A KLL sketch of size 10 / e over a sample of 12 / e^2 rows keeps the rank error within e at five standard deviations.
SKETCH_FACTOR, SAMPLE_FACTOR = 10, 12


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> dict[str, list[float]]:
    """Return observed values within ``rank_error`` of the target ranks. Empty columns are omitted.

    Uses Spark's deterministic sketch (Greenwald and Khanna, 2001) over all rows, in one scan.
    """
    if not MIN_RANK_ERROR <= rank_error <= 1:
        raise ValueError(
            f"no sketch offers a rank error of {rank_error}; use exact quantiles"
        )
    accuracy = math.ceil(2 / rank_error)
    sketches = (
        F.percentile_approx(F.expr(_finite_value(name)), list(probabilities), accuracy)
        for name in columns
    )
    result = rows.coalesce(_MAX_SKETCHES).agg(*sketches).first()
    return {name: values for name, values in zip(columns, result) if values}


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column over all rows, in two scans. Empty columns are omitted."""
    for margin in BRACKET_MARGINS:
        edges, estimated_rows = _sketch_overall(
            rows, columns, _edge_ranks(probabilities, margin), BRACKET_ERROR
        )
        edges_sql = array_of(
            array_of(map(number, values)) if values else "NULL" for values in edges
        )
        bracketed = rows.withColumn(
            "_edges", F.expr(edges_sql).cast("array<array<double>>")
        )
        result = _quantiles_from_brackets(
            bracketed, columns, probabilities, (), margin, estimated_rows
        ).collect()
        if all(None not in row["quantiles"] for row in result):
            break
    return {columns[row["_column"]]: row["quantiles"] for row in sorted(result)}


def grouped_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_sorted_group_rows: int = MAX_SORTED_GROUP_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quantiles per group: ``by``, ``column``, ``n`` and ``quantiles``, one row per group and column.

    A column with no values in a group produces no row. Small groups are sorted in full. Groups above
    ``max_sorted_group_rows`` are bracketed, so even a heavily skewed group is spread over all tasks.
    Passing ``sizes``, the row count ``n`` per group, avoids a scan.
    """
    rows = rows.select(*by, *columns)
    sizes = count_by(rows, *by) if sizes is None else sizes
    large_groups = materialize(
        sizes.where(F.col("n") > max_sorted_group_rows).select(
            *by, F.col("n").alias("_size")
        )
    )
    n_large, max_group_rows = large_groups.agg(F.count("*"), F.max("_size")).first()
    if n_large == 0:
        result = _quantiles_by_sorting(rows, by, columns, probabilities)
    else:
        large_groups = broadcast_if_small(large_groups, n_large)
        sample = null_safe_join(rows, large_groups, by).where(
            F.rand(0) * F.col("_size") < _required_sample_size(BRACKET_ERROR)
        )
        for margin in BRACKET_MARGINS:
            sketches = _sketch(
                sample, columns, _edge_ranks(probabilities, margin), by, BRACKET_ERROR
            )
            brackets = broadcast_if_small(
                materialize(sketches.select(*by, "_edges")), n_large
            )
            bracketed = null_safe_join(rows, brackets, by)
            result = materialize(
                _quantiles_from_brackets(
                    bracketed, columns, probabilities, by, margin, max_group_rows
                )
            )
            if result.where(F.exists("quantiles", F.isnull)).isEmpty():
                break
        result = result.unionByName(
            _quantiles_by_sorting(
                null_safe_join(rows, large_groups, by, "left_anti"),
                by,
                columns,
                probabilities,
            )
        )
    return result.select(
        *by, F.lit(list(columns))[F.col("_column")].alias("column"), "n", "quantiles"
    )


def _finite_value(name: str) -> str:
    return f"if({is_finite(name)}, double({quoted(name)}), NULL)"


def _interpolated_quantile_sql(probability: float, value_template: str) -> str:
    """Build the SQL for one quantile from a template that gives the value at a 0-based ``{rank}``."""
    position = f"({number(probability)} * (n - 1))"
    lower, upper = (
        value_template.format(rank=f"{rounding}({position})")
        for rounding in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _quantiles_by_sorting(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    # Map-side aggregation does not shrink collect_list, so shuffle the raw rows rather than partial lists.
    lists_sql = array_of(f"collect_list({_finite_value(name)})" for name in columns)
    return (
        rows.repartition(*by)
        .groupBy(*by)
        .agg(F.expr(lists_sql).alias("_lists"))
        .select(*by, F.posexplode("_lists").alias("_column", "_values"))
        .selectExpr(
            *map(quoted, by),
            "_column",
            "sort_array(_values) AS _values",
            "bigint(size(_values)) AS n",
        )
        .where("n > 0")
        .withColumn(
            "quantiles",
            F.expr(
                array_of(
                    _interpolated_quantile_sql(p, "_values[{rank}]")
                    for p in probabilities
                )
            ),
        )
        .drop("_values")
    )


def _required_sample_size(rank_error: float) -> float:
    return SAMPLE_FACTOR / rank_error**2


def _sketch(
    rows: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[float],
    by: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Compute each column's value count (``_counts``) and approximate values at ``ranks`` (``_edges``) per group."""
    values = [_finite_value(name) for name in columns]
    sketch_size = math.ceil(SKETCH_FACTOR / rank_error)
    ranks_sql = array_of(map(number, ranks))
    edges_sql = f"zip_with(_counts, _sketches, (n, s) -> if(n > 0, kll_sketch_get_quantile_double(s, {ranks_sql}), NULL))"
    return (
        rows.groupBy(*by)
        .agg(
            F.expr(array_of(f"count({value})" for value in values)).alias("_counts"),
            F.expr(
                array_of(
                    f"kll_sketch_agg_double({value}, {sketch_size})" for value in values
                )
            ).alias("_sketches"),
        )
        .select(*by, "_counts", F.expr(edges_sql).alias("_edges"))
    )


def _sketch_overall(
    rows: DataFrame, columns: Sequence[str], ranks: Sequence[float], rank_error: float
) -> tuple[list, float]:
    """Return each column's approximate values at ``ranks``, and an estimated row count.

    Sampling bounds the input to the single merge task regardless of the partition count. The
    sampling fraction is estimated from the input size, and increased if the sample is too small.
    """
    required_rows = _required_sample_size(rank_error)
    fraction = 2 * required_rows * 8 * len(rows.columns) / max(input_bytes(rows), 1)
    while True:
        counts, edges = _sketch(
            rows if fraction >= 1 else rows.sample(fraction, 0),
            columns,
            ranks,
            (),
            rank_error,
        ).first()
        if fraction >= 1 or min(counts) >= required_rows:
            return edges, max(counts) / min(fraction, 1)
        fraction *= 2 * required_rows / max(min(counts), 1)


def _edge_ranks(probabilities: Sequence[float], margin: float) -> list[float]:
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("probabilities must lie in 0..1")
    return [
        edge
        for p in sorted(probabilities)
        for edge in (max(p - margin, 0), min(p + margin, 1))
    ]


def _quantiles_from_brackets(
    bracketed: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
    margin: float,
    max_group_rows: float,
) -> DataFrame:
    """Select the target ranks from their brackets; a quantile is null if its bracket missed the rank.

    A value outside all brackets is counted at the lower edge of the next one and marked as inexact.
    A bracket that reaches the first or last rank is unbounded on that side, as the sample may lack the extremes.
    """
    unbounded_edges = {0: f"-{INFINITY}", 1: INFINITY}
    edges = [
        unbounded_edges.get(rank, f"_edges[_column][{i}]")
        for i, rank in enumerate(_edge_ranks(probabilities, margin))
    ]
    when_clauses = " ".join(
        f"WHEN _value < {lo} THEN {lo} WHEN _value <= {hi} THEN _value"
        for lo, hi in batched(edges, 2)
    )
    value_counts = (
        bracketed.select(
            *by, "_edges", F.posexplode(vector(columns)).alias("_column", "_value")
        )
        .where(is_finite("_value"))
        .withColumn("_level", F.expr(f"CASE {when_clauses} ELSE {INFINITY} END"))
        .groupBy(*by, "_column", "_level", F.expr("_level = _value AS _exact"))
        .agg(F.count("*").alias("_tally"))
    )
    keys = [*by, "_column"]
    max_bracket_rows = 4 * margin * len(probabilities) * max_group_rows
    ranked = with_running_total(
        value_counts, F.col("_tally"), ["_level", "_exact"], keys, max_bracket_rows
    )
    value_template = "max(if(_exact AND running_total - _tally <= {rank} AND {rank} < running_total, _level, NULL))"
    quantiles_sql = array_of(
        _interpolated_quantile_sql(p, value_template) for p in probabilities
    )
    return (
        ranked.withColumnRenamed("group_total", "n")
        .groupBy(*keys, "n")
        .agg(F.expr(quantiles_sql).alias("quantiles"))
    )
