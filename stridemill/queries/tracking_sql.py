"""DuckDB reference SQL for the queries in :mod:`stridemill.queries.tracking`."""

_RUNS = """
runs AS (
    SELECT * REPLACE (CASE WHEN isfinite(wssse) THEN wssse END AS wssse)
    FROM sweep_runs WHERE algo IS NOT NULL AND k IS NOT NULL AND isfinite(silhouette)
    QUALIFY row_number() OVER (PARTITION BY sweep_id, algo, k ORDER BY logged_at DESC, run_id DESC) = 1
)"""

BEST_RUN_CTES = """
filtered AS (
    FROM runs, (SELECT unnest(['', 'kmeans', 'bisectingkmeans', 'gaussianmixture']) AS algo_filter)
    WHERE algo_filter IN ('', lower(algo))
),
costs AS (
    SELECT *, round(lag(wssse) OVER curve - 2 * wssse + lead(wssse) OVER curve, 2) + 0 AS bend
    FROM filtered WHERE algo = 'KMeans' AND wssse IS NOT NULL
    WINDOW curve AS (PARTITION BY sweep_id, algo_filter ORDER BY k, run_id)
),
proposals AS (
    SELECT *, 1 AS preference, 'elbow' AS chosen_by FROM costs WHERE bend IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sweep_id, algo_filter ORDER BY bend DESC, k, run_id) = 1
    UNION ALL
    SELECT *, 2, 'kmeans_silhouette' FROM costs
    QUALIFY row_number() OVER (PARTITION BY sweep_id, algo_filter ORDER BY silhouette DESC, k, run_id) = 1
    UNION ALL
    SELECT *, NULL, 3, 'any_silhouette' FROM filtered
    QUALIFY row_number() OVER (PARTITION BY sweep_id, algo_filter ORDER BY silhouette DESC, logged_at, run_id) = 1
),
winners AS (FROM proposals QUALIFY preference = min(preference) OVER (PARTITION BY sweep_id, algo_filter))"""

KMEANS_RUNS = f"WITH {_RUNS} SELECT run_id, sweep_id, algo, k, silhouette, wssse FROM runs WHERE lower(algo) = 'kmeans'"

ELBOWS = f"""
WITH {_RUNS}, {BEST_RUN_CTES}
SELECT sweep_id, k, wssse, silhouette, bend FROM winners WHERE algo_filter = '' AND chosen_by = 'elbow'"""

BEST_SILHOUETTES = f"""
WITH {_RUNS}
SELECT sweep_id, run_id, k, silhouette, wssse FROM runs WHERE algo = 'KMeans'
QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY silhouette DESC, k) = 1"""

BEST_RUNS = f"""
WITH {_RUNS}, {BEST_RUN_CTES}
SELECT sweep_id, algo_filter, run_id, algo, k, silhouette, wssse, chosen_by FROM winners"""

LEADERBOARD = f"""
WITH {_RUNS}, {BEST_RUN_CTES}
SELECT sweep_id,
       (row_number() OVER (PARTITION BY sweep_id ORDER BY silhouette DESC, logged_at, run_id))::INTEGER AS rank_no,
       run_id, algo, k, silhouette, wssse, run_id IN (SELECT run_id FROM winners WHERE algo_filter = '') AS is_best
FROM runs"""

METRIC_CURVES = f"""
WITH {_RUNS}
SELECT sweep_id, algo, metric, k,
       (row_number() OVER (PARTITION BY sweep_id, algo, metric ORDER BY k))::INTEGER AS point_no, metric_value
FROM (UNPIVOT runs ON silhouette, wssse INTO NAME metric VALUE metric_value)
WHERE metric = 'silhouette' OR algo = 'KMeans'"""
