"""DuckDB reference SQL for the output tables of :mod:`stridemill.queries.live` after all input is processed.

The raw table and predictions match the batch results, so they need no separate reference SQL.
"""

from stridemill.layout import CHANNELS
from stridemill.queries.detectors_sql import DETECTED
from stridemill.queries.inputs_sql import REQUESTS, format_each, pct
from stridemill.queries.segments_sql import CLUSTER_PROFILES
from stridemill.queries.serving_sql import SCORED_REQUESTS

DETECTOR_FLAGS = f"""
WITH {DETECTED}
FROM (
    SELECT reading_id, subject, iso_score, lof_score,
           iso_score < (SELECT threshold FROM model_thresholds WHERE score_name = 'iso') AS iso_flag,
           lof_score < (SELECT threshold FROM model_thresholds WHERE score_name = 'lof') AS lof_flag
    FROM clean JOIN isolated USING (reading_id) JOIN factors USING (reading_id)
) WHERE iso_flag OR lof_flag"""

CLUSTER_SUMMARIES = f"""
SELECT cluster_id, n, pct, top_activities[1].activity AS top_activity, {format_each("{c}")} FROM ({CLUSTER_PROFILES})"""

HOURLY_ALERTS = f"""
WITH {SCORED_REQUESTS}
SELECT date_trunc('hour', event_time) AS hour_start, cluster_id, count(*) AS n,
       count(*) FILTER (is_anomaly) AS anomalies, count(*) FILTER (alert) AS alerts, max(anomaly_score) AS max_score
FROM answers GROUP BY ALL"""

DAILY_FENCE_DRIFT = f"""
WITH {REQUESTS}
SELECT event_time::DATE AS sent_day, channel, count(*) AS n,
       count(*) FILTER (x < lo) AS n_below, count(*) FILTER (x > hi) AS n_above,
       {pct("n_below + n_above", "n")} AS outlier_pct, avg(least(greatest(x, lo), hi)) AS clipped_mean
FROM (UNPIVOT new_readings ON {format_each("{c}", CHANNELS)} INTO NAME channel VALUE x) JOIN model_fences USING (channel)
GROUP BY sent_day, channel"""

LATEST_PER_SUBJECT = f"""
WITH {SCORED_REQUESTS}
SELECT subject, request_id, event_time, cluster_id, anomaly_score, is_anomaly FROM answers WHERE subject IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY event_time DESC, request_id DESC) = 1"""
