"""DuckDB reference SQL for the queries in :mod:`stridemill.queries.serving`."""

from stridemill.layout import CHANNELS, MAGNITUDES
from stridemill.queries.inputs_sql import (
    FINITE_CHANNELS,
    REQUESTS,
    STORED,
    format_each,
    features_sql,
    squared_distance,
)

_THRESHOLD = "(SELECT threshold FROM model_thresholds WHERE score_name = 'combined')"


def _distance_ratios_sql(
    source: str,
    key: str,
    fences: str = "model_fences",
    centroids: str = "model_centroids",
) -> str:
    return f"""
    SELECT *, list(distance ORDER BY cluster_id) OVER own AS distances,
           least(distance / (max(distance) OVER own + 1e-9), 1) AS ratio
    FROM (
        SELECT r.*, c.cluster_id, sqrt({squared_distance("r", "c")}) AS distance
        FROM ({features_sql(source, fences)}) r, {centroids} c
    )
    WINDOW own AS (PARTITION BY {key})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY distance, cluster_id) = 1"""


REQUEST_VALIDATION = f"""
WITH {REQUESTS}
SELECT request_id, coalesce({FINITE_CHANNELS}, false) AS is_valid,
       if(malformed, 'malformed', nullif(concat_ws(',', {format_each("if({c} IS NULL, '{c}', NULL)", CHANNELS)}), ''))
           AS reject_reason
FROM parsed"""

SCORED_REQUESTS = f"""{REQUESTS},
answers AS (
    SELECT request_id, subject, event_time, cluster_id, round(ratio, 4) AS anomaly_score,
           ratio > {_THRESHOLD} AS is_anomaly, round(ratio, 4) > 0.9 AS alert,
           list_transform(distances, lambda d: round(d, 6)) AS distances, {format_each("round({c}, 6) AS {c}", MAGNITUDES)}
    FROM ({_distance_ratios_sql("new_readings", "request_id")})
)"""

PREDICTIONS = (
    f"WITH {SCORED_REQUESTS} SELECT * EXCLUDE (subject, event_time) FROM answers"
)

LIVE_SCORES = f"""
WITH measured AS (FROM readings WHERE {FINITE_CHANNELS})
SELECT reading_id, cluster_id, round(distance, 6) AS distance, round(ratio, 4) AS anomaly_score,
       ratio > {_THRESHOLD} AS is_anomaly
FROM ({_distance_ratios_sql("measured", "reading_id")})"""

CALIBRATION = f"""
WITH {STORED},
ratios AS ({_distance_ratios_sql("clean", "reading_id")}),
limits AS (SELECT {_THRESHOLD} AS stored_threshold, quantile_cont(ratio, 0.95) AS calibrated_threshold FROM ratios)
SELECT (SELECT count(*) FROM ratios) AS n,
       stored_threshold, (SELECT count(*) FROM ratios WHERE ratio > stored_threshold) AS flagged_stored,
       calibrated_threshold, (SELECT count(*) FROM ratios WHERE ratio > calibrated_threshold) AS flagged_calibrated
FROM limits"""

REBUILT_MODEL_PREDICTIONS = f"""
WITH {STORED}, {REQUESTS},
centroids AS MATERIALIZED (
    SELECT cluster_id, {format_each("avg(f.{c}) AS {c}")}
    FROM ({features_sql("clean", "own_fences")}) f JOIN clustered USING (reading_id) GROUP BY cluster_id
),
calibrated AS (SELECT quantile_cont(ratio, 0.95) FROM ({_distance_ratios_sql("clean", "reading_id", "own_fences", "centroids")}))
SELECT request_id, cluster_id, round(ratio, 4) AS anomaly_score, ratio > (FROM calibrated) AS is_anomaly
FROM ({_distance_ratios_sql("new_readings", "request_id", "own_fences", "centroids")})"""
