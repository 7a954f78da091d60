"""DuckDB reference SQL for the exact queries in :mod:`stridemill.queries.anomalies`."""

from stridemill.layout import FEATURES
from stridemill.queries.detectors_sql import DETECTED
from stridemill.queries.inputs_sql import format_each, pct

_MINMAX_TEMPLATE = (
    "({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER () + 1e-9)"
)

_FLAGGED = f"""{DETECTED},
blended AS MATERIALIZED (
    SELECT reading_id, iso_score, lof_score,
           1 - ({format_each(_MINMAX_TEMPLATE, ("iso_score", "lof_score"), " + ")}) / 2 AS anomaly_score
    FROM isolated JOIN factors USING (reading_id)
),
limits AS (
    SELECT quantile_cont(iso_score, 0.05) AS iso_threshold, quantile_cont(lof_score, 0.05) AS lof_threshold,
           quantile_cont(anomaly_score, 0.95) AS combined_threshold
    FROM blended
),
flagged AS (SELECT blended.*, anomaly_score > combined_threshold AS is_anomaly FROM blended, limits),
anomalies AS (
    SELECT *, count(*) OVER () AS total_anomalies FROM flagged JOIN clustered USING (reading_id) WHERE is_anomaly
)"""

BLENDED_SCORES = f"WITH {_FLAGGED} FROM flagged"

THRESHOLD_SUMMARY = f"""
WITH {_FLAGGED}
SELECT *, {pct("total_anomalies", "n")} AS anomaly_pct
FROM limits, (SELECT count(*) AS n, count(*) FILTER (is_anomaly) AS total_anomalies FROM flagged)"""

TOP_ANOMALIES = f"""
WITH {_FLAGGED}
SELECT (row_number() OVER (ORDER BY a.anomaly_score DESC, reading_id))::INTEGER AS rank_no,
       reading_id, total_anomalies, activity, subject, cluster_id,
       {format_each("round(a.{c}, 6) + 0 AS {c}", ("anomaly_score", "iso_score", "lof_score", *FEATURES))}
FROM anomalies a QUALIFY rank_no <= 500"""

MATCHING_ANOMALIES = f"""
WITH {_FLAGGED}
SELECT reading_id, row_number() OVER (ORDER BY anomaly_score DESC, reading_id) AS rank_no, subject, anomaly_score,
       count(*) OVER () AS matched, total_anomalies
FROM anomalies
WHERE cluster_id = (SELECT min(cluster_id) FROM model_centroids) AND activity = 0 AND anomaly_score >= 0.35"""

SEVERITIES = f"""
WITH {_FLAGGED}
SELECT reading_id, subject, activity, anomaly_score, round(100 * anomaly_score)::INTEGER AS score_pct,
       CASE WHEN anomaly_score > 0.8 THEN 'high' WHEN anomaly_score > 0.6 THEN 'medium' ELSE 'low' END AS severity
FROM anomalies"""

ANOMALY_RATES = f"""
WITH {_FLAGGED},
labelled AS (
    SELECT is_anomaly, anomaly_score, activity::VARCHAR AS activity, subject, cluster_id::VARCHAR AS cluster
    FROM flagged JOIN clustered USING (reading_id)
)
SELECT dimension, member, count(*) AS n, count(*) FILTER (is_anomaly) AS anomalies,
       {pct("anomalies", "n")} AS anomaly_pct, max(anomaly_score) AS max_score
FROM (UNPIVOT labelled ON activity, subject, cluster INTO NAME dimension VALUE member)
GROUP BY dimension, member"""

DETECTOR_FLAG_COMBINATIONS = f"""
WITH {_FLAGGED}
SELECT *, {pct("n", "sum(n) OVER ()")} AS pct FROM (
    SELECT iso_score < iso_threshold AS iso_flag, lof_score < lof_threshold AS lof_flag, is_anomaly, count(*) AS n
    FROM flagged, limits GROUP BY ALL
)"""
