"""DuckDB reference SQL for the queries in :mod:`stridemill.queries.segments` that have exact expected results."""

from stridemill.queries.inputs_sql import STORED, format_each, pct, squared_distance

CLUSTERED_TABLE = f"WITH {STORED} SELECT reading_id, cluster_id, activity, subject, {format_each('{c}')} FROM clustered"

CLUSTER_COSTS = f"""
WITH {STORED}
SELECT cluster_id, count(*) AS n, round(sum(sq_distance), 2) AS wssse,
       round(sum(sum(sq_distance)) OVER (), 2) AS total_wssse
FROM clustered GROUP BY cluster_id"""

_SQUARED_LENGTH = format_each("r.{c}_scaled * r.{c}_scaled", separator=" + ")

SQUARED_SILHOUETTES = f"""
WITH {STORED},
sums AS (
    SELECT cluster_id, count(*) AS n, sum({_SQUARED_LENGTH}) AS lengths, {format_each("sum({c}_scaled) AS {c}")}
    FROM clustered r GROUP BY cluster_id
),
summed_distances AS (
    SELECT reading_id, r.cluster_id, r.cluster_id = s.cluster_id AS own, n,
           n * ({_SQUARED_LENGTH}) + lengths - 2 * ({format_each("r.{c}_scaled * s.{c}", separator=" + ")}) AS total
    FROM clustered r, sums s
),
scores AS (
    SELECT cluster_id, max(total / nullif(n - 1, 0)) FILTER (own) AS a, min(total / n) FILTER (NOT own) AS b,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS score
    FROM summed_distances GROUP BY reading_id, cluster_id
)
SELECT cluster_id, count(*) AS n, round(avg(score), 4) AS silhouette,
       (SELECT round(avg(score), 4) FROM scores) AS overall
FROM scores GROUP BY cluster_id"""

_TOP_ACTIVITIES = """
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, activity))::INTEGER AS rank_no,
       activity, n
FROM (SELECT cluster_id, activity, count(*) AS n FROM clustered GROUP BY ALL)
QUALIFY rank_no <= 5"""

TOP_ACTIVITIES = f"WITH {STORED} {_TOP_ACTIVITIES}"

CLUSTER_PROFILES = f"""
WITH {STORED}
FROM (
    SELECT cluster_id, count(*) AS n, {pct("count(*)", "sum(count(*)) OVER ()")} AS pct,
           {format_each("round(avg({c})::DECIMAL(38, 12), 6)::DOUBLE AS {c}")}
    FROM clustered GROUP BY cluster_id
) JOIN (
    SELECT cluster_id, list(struct_pack(activity, count := n) ORDER BY rank_no) AS top_activities
    FROM ({_TOP_ACTIVITIES}) GROUP BY cluster_id
) USING (cluster_id)"""

CLUSTER_BY_ACTIVITY = f"""
WITH {STORED}
SELECT cluster_id, activity, count(reading_id) AS n
FROM (FROM (SELECT DISTINCT cluster_id FROM clustered), (SELECT DISTINCT activity FROM clustered))
LEFT JOIN clustered USING (cluster_id, activity)
GROUP BY ALL"""

SUBJECT_MIX = f"""
WITH {STORED}
SELECT *, {pct("n", "sum(n) OVER (PARTITION BY subject)")} AS pct,
       row_number() OVER (PARTITION BY subject ORDER BY n DESC, cluster_id) = 1 AS is_dominant
FROM (SELECT subject, cluster_id, count(*) AS n FROM clustered GROUP BY ALL)"""

CENTROID_DRIFT = f"""
WITH {STORED},
means AS (SELECT cluster_id, count(*) AS n, {format_each("avg({c}) AS {c}")} FROM clustered GROUP BY cluster_id)
SELECT cluster_id, feature, coalesce(n, 0) AS n, stored_mean, current_mean,
       CASE WHEN n > 0 THEN if(hi = lo, 0, (current_mean - stored_mean) / (hi - lo)) END AS scaled_shift
FROM (UNPIVOT model_centroids ON {format_each("{c}")} INTO NAME feature VALUE stored_mean)
JOIN model_ranges USING (feature)
LEFT JOIN (UNPIVOT means ON {format_each("{c}")} INTO NAME feature VALUE current_mean) USING (cluster_id, feature)"""

ASSIGNMENT_PAIRS = f"""
WITH {STORED},
pairs AS (
    SELECT r.cluster_id AS scaled_cluster_id, c.cluster_id AS raw_cluster_id
    FROM clustered r, model_centroids c
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY {squared_distance("r", "c")}, c.cluster_id) = 1
)
SELECT *, {pct("n", "sum(n) OVER ()")} AS pct, scaled_cluster_id = raw_cluster_id AS agrees
FROM (SELECT *, count(*) AS n FROM pairs GROUP BY ALL)"""
