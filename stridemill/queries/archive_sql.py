"""DuckDB reference SQL for the queries in :mod:`stridemill.queries.archive`."""

from stridemill.layout import FEATURES
from stridemill.queries.inputs_sql import format_each, is_strict_json
from stridemill.queries.tracking_sql import BEST_RUN_CTES

_RESULTS = (
    "cluster_stats",
    "anomalies",
    "anomaly_thresholds",
    "centroids",
    "iqr_bounds",
    "experiment_results",
)

_RELEASES = f"""
statuses AS MATERIALIZED (
    SELECT *, bool_and(status = 'ok') OVER (PARTITION BY release_id) AS exported FROM (
        SELECT release_id, file_name, file_text,
               if(file_text IS NULL, 'missing', if({is_strict_json("file_text")}, 'ok', 'invalid')) AS status
        FROM (
            SELECT release_id, unnest([{format_each("'{c}.json'", _RESULTS)}]) AS file_name
            FROM (SELECT DISTINCT release_id FROM archive_files)
        ) LEFT JOIN archive_files USING (release_id, file_name)
    )
),
releases AS MATERIALIZED (
    SELECT release_id, {format_each("max(file_text) FILTER (file_name = '{c}.json')::JSON AS {c}", _RESULTS)}
    FROM statuses WHERE exported GROUP BY release_id
),
clusters AS (
    SELECT release_id, e.key::BIGINT AS cluster_id, e.value AS entry FROM releases, json_each(cluster_stats) e
)"""

FILE_STATUSES = f"""
WITH {_RELEASES} SELECT release_id, file_name, status, strlen(file_text) AS n_bytes, exported FROM statuses"""

RELEASE_SUMMARIES = f"""
WITH {_RELEASES}
SELECT release_id, len(json_keys(cluster_stats))::INTEGER AS k,
       coalesce(list_sum(json_extract(cluster_stats, '$.*.size')::BIGINT[]), 0)::BIGINT AS n_readings,
       coalesce(array_to_string(json_keys(json_extract(centroids, '$.*')[1]), ','), '') AS feature_names,
       (anomalies ->> 'total_anomalies')::BIGINT AS total_anomalies,
       json_array_length(anomalies, '$.records')::INTEGER AS n_records,
       len(json_keys(iqr_bounds))::INTEGER AS n_fences,
       json_array_length(experiment_results)::INTEGER AS n_runs,
       {format_each("(anomaly_thresholds ->> '{c}_threshold')::DOUBLE AS {c}_threshold", ("iso", "lof", "combined"))}
FROM releases"""

PUBLISHED_CLUSTERS = f"""
WITH {_RELEASES}
SELECT release_id, cluster_id, (row_number() OVER (PARTITION BY release_id ORDER BY cluster_id))::INTEGER AS list_no,
       (count(*) OVER (PARTITION BY release_id))::INTEGER AS k,
       (entry ->> 'size')::BIGINT AS n, (entry ->> 'pct')::DOUBLE AS pct,
       (entry ->> '$.top_activities[0].activity')::INTEGER AS top_activity,
       (entry ->> '$.top_activities[0].count')::BIGINT AS top_count
FROM clusters"""

PUBLISHED_MEANS = f"""
WITH {_RELEASES}
SELECT release_id, cluster_id, feature_no, feature, coalesce((entry -> 'feature_means' ->> feature)::DOUBLE, 0) AS mean
FROM clusters, (VALUES {format_each("({i}, '{c}')")}) features(feature_no, feature)"""

ANOMALY_PAGES = f"""
WITH {_RELEASES},
records AS (
    SELECT release_id, stored_no, total_anomalies, (record ->> 'activity')::INTEGER AS activity,
           record ->> 'subject' AS subject, (record ->> 'cluster')::BIGINT AS cluster_id,
           {format_each("(record ->> '{c}')::DOUBLE AS {c}", ("anomaly_score", "iso_score", "lof_score", *FEATURES))}
    FROM (
        SELECT release_id, total_anomalies, unnest(listed) AS record, generate_subscripts(listed, 1) AS stored_no
        FROM (
            SELECT release_id, (anomalies ->> 'total_anomalies')::BIGINT AS total_anomalies,
                   json_extract(anomalies, '$.records[*]') AS listed
            FROM releases
        )
    )
)
SELECT release_id, request,
       (row_number() OVER (PARTITION BY release_id, request ORDER BY stored_no))::INTEGER AS match_no,
       count(*) OVER (PARTITION BY release_id, request) AS matched, records.* EXCLUDE (release_id, stored_no)
FROM records, (VALUES ('default', 1, 50), ('filtered', 21, 40)) pages(request, first_no, last_no)
WHERE request = 'default' OR (cluster_id = 0 AND activity = 0 AND anomaly_score >= 0.6)
QUALIFY match_no BETWEEN first_no AND last_no"""

_PUBLISHED_RUNS = f"""
{_RELEASES},
runs AS (
    SELECT release_id AS sweep_id, e.key::BIGINT AS run_id, 0 AS logged_at, e.value ->> 'algo' AS algo,
           (e.value ->> 'k')::INTEGER AS k, {format_each("(e.value ->> '{c}')::DOUBLE AS {c}", ("silhouette", "wssse"))}
    FROM releases, json_each(experiment_results) e
), {BEST_RUN_CTES}"""

PUBLISHED_BEST_RUNS = f"""
WITH {_PUBLISHED_RUNS}
SELECT sweep_id AS release_id, algo, k, silhouette, wssse, chosen_by FROM winners WHERE algo_filter = ''"""

FILTERED_PUBLISHED_RUNS = f"""
WITH {_PUBLISHED_RUNS}
SELECT sweep_id AS release_id, spelled AS algo_filter, (run_id + 1)::INTEGER AS run_no, algo, k, silhouette, wssse,
       chosen_by IS NOT NULL AS is_best
FROM filtered
JOIN (SELECT unnest(['', 'kmeans', 'BisectingKMeans', 'GAUSSIANMIXTURE']) AS spelled) ON lower(spelled) = algo_filter
LEFT JOIN (SELECT sweep_id, algo_filter, run_id, chosen_by FROM winners) USING (sweep_id, algo_filter, run_id)"""
