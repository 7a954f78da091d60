"""Cast raw input to typed readings, drop incomplete rows, and report data quality metrics."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.errors import DataQualityError
from stridemill.frames import with_pushdown_barrier
from stridemill.functions.numeric import INFINITY, is_finite, quoted
from stridemill.functions.text import parse_decimal, parse_integer
from stridemill.layout import CHANNELS, LABELS
from stridemill.operators.summaries import summarize_columns

# Source files may omit the underscore in channel names, and they capitalise the activity column.
COMPACT_NAMES = {channel.replace("_", ""): channel for channel in CHANNELS}
REQUIRED_HEADER = (*CHANNELS, "Activity", "subject")

# The number of complete readings must exceed this for an analysis to be considered reliable.
MINIMUM_ROWS = 1_000_000


def normalize_names(names: Sequence[str]) -> list[str]:
    """Expand compact channel names: ``alx`` becomes ``al_x``. Matching is case-sensitive."""
    return [COMPACT_NAMES.get(name, name) for name in names]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of a DataFrame using :func:`normalize_names`."""
    return df.toDF(*normalize_names(df.columns))


def require_columns(
    names: Sequence[str], required: Sequence[str] = REQUIRED_HEADER
) -> list[str]:
    """Validate that each required column occurs exactly once, and return the extra column names."""
    occurrences = Counter(names)
    missing = [name for name in required if occurrences[name] == 0]
    duplicates = [name for name in required if occurrences[name] > 1]
    if missing or duplicates:
        raise DataQualityError(
            f"missing columns: {missing}; doubled columns: {duplicates}"
        )
    return [name for name in names if name not in required]


def _cast_expressions(channels: Sequence[str]) -> dict[str, str]:
    channel_exprs = {channel: parse_decimal(channel) for channel in channels}
    return {
        **channel_exprs,
        "activity": parse_integer("activity"),
        "subject": "nullif(subject, '')",
    }


def coerce_types(raw_df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Cast strings to finite channels, an integer activity and a non-empty subject. Invalid values become null."""
    return with_pushdown_barrier(
        raw_df,
        {name: F.expr(expr) for name, expr in _cast_expressions(channels).items()},
    )


def cast_report(raw_df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Count the missing, unparseable and valid values in each string column."""
    cast_exprs = _cast_expressions(channels)
    counts = summarize_columns(
        raw_df,
        list(cast_exprs),
        "column_name",
        lambda name: {
            "n_lines": "count(1)",
            "n_present": f"count(nullif({quoted(name)}, ''))",
            "n_valid": f"count({cast_exprs[name]})",
        },
    )
    return counts.selectExpr(
        "column_name",
        "n_lines",
        "n_lines - n_present AS n_absent",
        "n_present - n_valid AS n_unreadable",
        "n_valid",
    )


def is_complete(
    channels: Sequence[str] = CHANNELS, labels: Sequence[str] = LABELS
) -> Column:
    """Build a predicate that is true if all channels are finite and no label is null, otherwise false or null."""
    return F.expr(
        " AND ".join(
            [
                *map(is_finite, channels),
                *(f"{quoted(label)} IS NOT NULL" for label in labels),
            ]
        )
    )


def drop_incomplete(
    df: DataFrame, channels: Sequence[str] = CHANNELS, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Keep only rows with finite channels and non-null labels."""
    return df.where(is_complete(channels, labels))


def missing_values(
    df: DataFrame, channels: Sequence[str] = CHANNELS, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count the null, NaN and infinite values per column, with their total in ``n_missing``."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        column = quoted(name)
        is_numeric = name in channels
        return {
            "n_null": f"count(1) - count({column})",
            "n_nan": f"count_if(isnan({column}))" if is_numeric else "0L",
            "n_infinite": (
                f"count_if(abs({column}) = {INFINITY})" if is_numeric else "0L"
            ),
        }

    report = summarize_columns(df, [*channels, *labels], "column_name", build_agg_exprs)
    return report.withColumn("n_missing", F.expr("n_null + n_nan + n_infinite"))


def check_completeness(
    df: DataFrame, min_rows: int = MINIMUM_ROWS, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return a one-row report of whether the number of complete readings exceeds ``min_rows``."""
    counts = df.agg(
        F.count("*").alias("n_total"),
        F.count_if(is_complete(labels=labels)).alias("n_clean"),
    )
    return counts.withColumns(
        {
            "n_dropped": F.col("n_total") - F.col("n_clean"),
            "minimum": F.lit(min_rows).cast("bigint"),
            "passed": F.col("n_clean") > min_rows,
        }
    )
