"""Numeric expressions for channels and features. Functions take column names and return SQL strings."""

import math
from collections.abc import Iterable, Sequence

INFINITY = "double('inf')"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_of(expressions: Iterable[str]) -> str:
    """Combine SQL expressions into an array expression."""
    return f"array({', '.join(expressions)})"


def is_finite(name: str) -> str:
    """Check that a value is finite: false for NaN and infinities (Spark orders NaN above infinity), null for null."""
    return f"abs({quoted(name)}) < {INFINITY}"


def is_outside(name: str, lower: float, upper: float) -> str:
    """Check whether a value is strictly outside ``[lower, upper]``."""
    return f"({quoted(name)} < {number(lower)} OR {quoted(name)} > {number(upper)})"


def clipped(name: str, lower: float, upper: float) -> str:
    """Clip a value to ``[lower, upper]``. Null and non-finite values become null rather than a bound."""
    return f"if({is_finite(name)}, least(greatest({quoted(name)}, {number(lower)}), {number(upper)}), NULL)"


def magnitude(names: Sequence[str]) -> str:
    """Compute the Euclidean norm of the vector formed by the named columns."""
    return (
        "sqrt(" + " + ".join(f"{quoted(name)} * {quoted(name)}" for name in names) + ")"
    )


def min_max_scale(name: str, lower: float, upper: float) -> str:
    """Scale a value from ``[lower, upper]`` to ``[0, 1]``. A constant feature maps to 0.5."""
    if upper == lower:
        return f"if({quoted(name)} IS NULL, NULL, 0.5D)"
    return f"({quoted(name)} - {number(lower)}) / {number(upper - lower)}"


def squared_distance(names: Sequence[str], centroid: Sequence[float]) -> str:
    """Compute the squared Euclidean distance from the named columns to ``centroid``."""
    terms = (
        f"pow({quoted(name)} - {number(value)}, 2D)"
        for name, value in zip(names, centroid, strict=True)
    )
    return f"({' + '.join(terms)})"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage rounded to two decimal places, or null if ``denominator`` is 0."""
    return f"round(try_divide(100D * {quoted(numerator)}, {quoted(denominator)}), 2)"
