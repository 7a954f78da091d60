"""DuckDB reference SQL for the queries in :mod:`stridemill.queries.preparation` that have exact expected results."""

from stridemill.layout import CHANNELS
from stridemill.queries.inputs_sql import (
    FINITE_CHANNELS,
    FITTED,
    READINGS,
    REQUESTS,
    STORED,
    format_each,
    features_sql,
    magnitudes_sql,
    pct,
    quartiles_by,
    scaled_features_sql,
)

CHANNEL_FENCES = f"WITH {READINGS} SELECT channel, q1, q3, lo, hi FROM own_fences"

SUBJECT_FENCES = f"WITH {READINGS} {quartiles_by('subject, channel')}"

CLIPPING_REPORT = f"""
WITH {READINGS}
SELECT channel, lo, hi, count(x) AS n, count(*) FILTER (x < lo) AS n_below, count(*) FILTER (x > hi) AS n_above,
       {pct("n_below + n_above", "n")} AS clipped_pct, min(clipped) AS clipped_min, max(clipped) AS clipped_max,
       count(*) FILTER (clipped < lo OR clipped > hi) AS n_remaining
FROM (
    SELECT *, CASE WHEN x < lo THEN lo WHEN x > hi THEN hi ELSE x END AS clipped
    FROM model_fences LEFT JOIN channel_values USING (channel)
)
GROUP BY channel, lo, hi"""

FEATURE_TABLE = f"""
WITH {FITTED}
SELECT reading_id, activity, subject, {format_each("{c}")}, {format_each("{c}_scaled")} FROM ({scaled_features_sql("fitted", "own_ranges")})"""

_CLIPPED_OR_NULL = """
    (SELECT least(greatest({c}, lo), hi) FROM model_fences WHERE channel = '{c}' AND isfinite({c})) AS {c}"""

STORED_FEATURE_VECTORS = f"""
WITH {STORED},
clipped AS (SELECT reading_id, {format_each(_CLIPPED_OR_NULL, CHANNELS)} FROM readings),
measured AS ({magnitudes_sql("clipped")})
SELECT reading_id, {format_each("{c}")}, CASE WHEN {FINITE_CHANNELS} THEN [{format_each("{c}_scaled")}] END AS features
FROM ({scaled_features_sql("measured", "stored_ranges")})"""

SCALED_REQUESTS = f"""
WITH {FITTED}, {REQUESTS},
prepared AS ({features_sql("new_readings", "own_fences")})
SELECT request_id, {format_each("{c}_scaled")} FROM ({scaled_features_sql("prepared", "own_ranges")})"""
