"""Feature engineering: clip outliers to IQR fences, add magnitudes, scale to a common range."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.errors import DataQualityError
from stridemill.frames import with_expressions
from stridemill.functions import numeric
from stridemill.functions.numeric import number, quoted
from stridemill.functions.vectors import vector
from stridemill.layout import (
    CHANNELS,
    FEATURES,
    SCALED_FEATURES,
    CHANNELS_BY_MAGNITUDE,
    scaled_name,
)
from stridemill.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    grouped_quantiles,
)
from stridemill.operators.summaries import summarize_columns

Bounds = Mapping[str, Sequence[float]]
"""Lower and upper bounds keyed by column name."""

QUARTILES = (0.25, 0.75)
IQR_FACTOR = 1.5


def quartiles(
    df: DataFrame, columns: Sequence[str] = CHANNELS, rank_error: float = 0.0
) -> Bounds:
    """Compute exact Q1 and Q3 per column, or approximate them in a single scan if ``rank_error`` is positive."""
    if rank_error:
        return approximate_quantiles(df, columns, QUARTILES, rank_error)
    return exact_quantiles(df, columns, QUARTILES)


def fence_pair(q1, q3, factor: float = IQR_FACTOR) -> tuple:
    """Return the fences ``factor`` IQRs below ``q1`` and above ``q3``. Accepts numbers or columns."""
    return q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)


def fit_fences(
    df: DataFrame,
    columns: Sequence[str] = CHANNELS,
    factor: float = IQR_FACTOR,
    rank_error: float = 0.0,
) -> Bounds:
    """Compute IQR outlier fences per column. Empty input returns an empty mapping."""
    return {
        name: fence_pair(q1, q3, factor)
        for name, (q1, q3) in quartiles(df, columns, rank_error).items()
    }


def grouped_quartiles(
    df: DataFrame,
    group_columns: Sequence[str],
    columns: Sequence[str] = CHANNELS,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute the count ``n`` and exact quartiles ``q1`` and ``q3`` per group and ``channel``."""
    quantiles_df = grouped_quantiles(
        df, group_columns, columns, QUARTILES, sizes=group_sizes
    )
    return quantiles_df.selectExpr(
        *map(quoted, group_columns),
        "`column` AS channel",
        "n",
        "quantiles[0] AS q1",
        "quantiles[1] AS q3",
    )


def with_fence_columns(
    quartiles_df: DataFrame, factor: float = IQR_FACTOR
) -> DataFrame:
    """Add the fences ``lo`` and ``hi``, computed from the ``q1`` and ``q3`` columns."""
    lo, hi = fence_pair(F.col("q1"), F.col("q3"), factor)
    return quartiles_df.withColumns({"lo": lo, "hi": hi})


def winsorize(df: DataFrame, fences: Bounds) -> DataFrame:
    """Clip each column in ``fences`` to its bounds. No rows are dropped, and missing values are preserved."""
    return with_expressions(
        df, {name: numeric.clipped(name, lo, hi) for name, (lo, hi) in fences.items()}
    )


def add_magnitudes(
    df: DataFrame,
    channels_by_magnitude: Mapping[str, Sequence[str]] = CHANNELS_BY_MAGNITUDE,
) -> DataFrame:
    """Add the magnitude of each sensor's x/y/z vector."""
    return with_expressions(
        df,
        {name: numeric.magnitude(axes) for name, axes in channels_by_magnitude.items()},
    )


def with_features(df: DataFrame, fences: Bounds) -> DataFrame:
    """Build the unscaled features: clip the channels, then add magnitudes computed from the clipped values."""
    return add_magnitudes(winsorize(df, fences))


def fit_ranges(df: DataFrame, columns: Sequence[str] = FEATURES) -> Bounds:
    """Compute the minimum and maximum per column in one scan. Empty input returns an empty mapping."""
    min_max_row = df.selectExpr(
        *(f"array(min({quoted(name)}), max({quoted(name)}))" for name in columns)
    ).first()
    return {
        name: (lo, hi) for name, (lo, hi) in zip(columns, min_max_row) if lo is not None
    }


def minmax_scale(
    df: DataFrame, ranges: Bounds, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a ``_scaled`` version of each column, null if no range was fitted. New data may fall outside [0, 1]."""
    return with_expressions(
        df,
        {
            scaled_name(name): (
                numeric.min_max_scale(name, *ranges[name])
                if name in ranges
                else "double(NULL)"
            )
            for name in columns
        },
    )


def scale_point(
    point: Sequence[float], ranges: Bounds, columns: Sequence[str] = FEATURES
) -> list[float]:
    """Scale a single point, such as a centroid, with the same formula as :func:`minmax_scale`."""
    bounds = (ranges[name] for name in columns)
    return [
        0.5 if hi == lo else (value - lo) / (hi - lo)
        for value, (lo, hi) in zip(point, bounds, strict=True)
    ]


def assemble_features(
    df: DataFrame,
    columns: Sequence[str] = SCALED_FEATURES,
    features_column: str = "features",
) -> DataFrame:
    """Assemble ``columns`` in order into an array column, which is null if any input is null."""
    all_non_null = F.expr(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )
    return df.withColumn(features_column, F.when(all_non_null, vector(columns)))


def unpack_features(
    df: DataFrame,
    columns: Sequence[str] = SCALED_FEATURES,
    features_column: str = "features",
) -> DataFrame:
    """Replace the feature array with one column per element. Inverse of :func:`assemble_features`."""
    return with_expressions(
        df,
        {column: f"{quoted(features_column)}[{i}]" for i, column in enumerate(columns)},
    ).drop(features_column)


def validate_within_fences(ranges: Bounds, fences: Bounds) -> None:
    """Raise ``DataQualityError`` if a clipped column's minimum or maximum is outside its fences."""
    out_of_bounds = [
        name
        for name, (lo, hi) in fences.items()
        if not lo <= ranges[name][0] <= ranges[name][1] <= hi
    ]
    if out_of_bounds:
        raise DataQualityError(
            f"values remain outside their fences after clipping: {out_of_bounds}"
        )


def clipping_report(df: DataFrame, fences: Bounds) -> DataFrame:
    """Report per ``channel`` the number of values clipped at each fence, the new range and any remaining outliers."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        lo, hi = fences[name]
        clipped_column = f"_clipped_{name}"
        return {
            "lo": number(lo),
            "hi": number(hi),
            "n": "count(1)",
            "n_below": f"count_if({quoted(name)} < {number(lo)})",
            "n_above": f"count_if({quoted(name)} > {number(hi)})",
            "clipped_min": f"min({quoted(clipped_column)})",
            "clipped_max": f"max({quoted(clipped_column)})",
            "n_remaining": f"count_if({numeric.is_outside(clipped_column, lo, hi)})",
        }

    clipped_df = with_expressions(
        df,
        {f"_clipped_{name}": numeric.clipped(name, *fences[name]) for name in fences},
    )
    report = summarize_columns(clipped_df, list(fences), "channel", build_agg_exprs)
    return report.withColumn(
        "_clipped", F.col("n_below") + F.col("n_above")
    ).selectExpr(
        "channel",
        "lo",
        "hi",
        "n",
        "n_below",
        "n_above",
        f"{numeric.percent('_clipped', 'n')} AS clipped_pct",
        "clipped_min",
        "clipped_max",
        "n_remaining",
    )


@dataclass(frozen=True)
class Scaler:
    """Fitted clipping fences and feature ranges used to transform channels into model input."""

    fences: Bounds
    ranges: Bounds

    @classmethod
    def fit(cls, readings: DataFrame, fences: Bounds | None = None) -> "Scaler":
        """Fit on complete readings, computing exact fences by default, and validate the clipped ranges."""
        fences = fit_fences(readings) if fences is None else fences
        ranges = fit_ranges(with_features(readings, fences))
        validate_within_fences(ranges, fences)
        return cls(fences, ranges)

    def transform(self, readings: DataFrame) -> DataFrame:
        """Clip the channels and add magnitudes and scaled features. Supports streaming DataFrames."""
        return minmax_scale(with_features(readings, self.fences), self.ranges)
