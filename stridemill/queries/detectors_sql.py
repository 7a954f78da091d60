"""Brute-force DuckDB reference SQL for the exact queries in :mod:`stridemill.queries.detectors`."""

from stridemill.queries.inputs_sql import (
    REQUESTS,
    STORED,
    format_each,
    features_sql,
    magnitudes_sql,
    squared_distance,
)


def _average_path_length_sql(n: str) -> str:
    return f"CASE WHEN {n} <= 2 THEN {n} - 1 ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n} END"


def _nearest(
    source: str,
    key: str,
    points: str = "model_points",
    point_key: str = "point_id",
    where: str = "true",
) -> str:
    """Build SQL that finds the 20 nearest ``points`` for each row of ``source``.

    The result has the ``key`` column, ``rank_no``, ``distance`` and ``neighbour``.
    """
    return f"""
    SELECT {key}, generate_subscripts(nearest, 1)::INTEGER AS rank_no, unnest(nearest, recursive := true) FROM (
        SELECT q.{key},
               min(struct_pack(distance := sqrt({squared_distance("q", "p")}), neighbour := p.{point_key}), 20) AS nearest
        FROM {source} q, {points} p WHERE {where} GROUP BY q.{key}
    )"""


def _lof_score_sql(source: str) -> str:
    return f"""
    SELECT reading_id, -avg(density) * (avg(greatest(k_distance, distance)) + 1e-10) AS lof_score
    FROM ({_nearest(source, "reading_id")}) JOIN (FROM radii JOIN densities USING (point_id)) ON neighbour = point_id
    GROUP BY reading_id"""


DETECTED = f"""RECURSIVE {STORED},
walks AS (
    SELECT reading_id, tree_id, 1 AS node_no, 0 AS steps FROM featured, (SELECT DISTINCT tree_id FROM model_trees)
    UNION ALL
    SELECT reading_id, tree_id,
           2 * node_no + (CASE feature_no {format_each("WHEN {i} THEN {c}", separator=" ")} END > split_value)::INTEGER,
           steps + 1
    FROM walks JOIN model_trees USING (tree_id, node_no) JOIN featured USING (reading_id) WHERE feature_no > 0
),
isolated AS (
    SELECT reading_id, avg(steps + {_average_path_length_sql("n_rows")} ORDER BY tree_id) AS mean_path,
           -pow(2, -mean_path / (SELECT {_average_path_length_sql("max(n_rows)")} FROM model_trees)) AS iso_score
    FROM walks JOIN model_trees USING (tree_id, node_no) WHERE feature_no = 0 GROUP BY reading_id
),
own_neighbours AS MATERIALIZED ({_nearest("model_points", "point_id", where="p.point_id <> q.point_id")}),
radii AS (SELECT point_id, max(distance) AS k_distance FROM own_neighbours GROUP BY point_id),
densities AS (
    SELECT o.point_id, 1 / (avg(greatest(k_distance, distance)) + 1e-10) AS density
    FROM own_neighbours o JOIN radii r ON neighbour = r.point_id GROUP BY o.point_id
),
factors AS ({_lof_score_sql("featured")})"""

ISOLATION_SCORES = f"WITH {DETECTED} FROM isolated"

LOF_SCORES = f"WITH {DETECTED} FROM factors"

SIMILAR_READINGS = f"""
WITH {STORED}, {REQUESTS},
asked AS MATERIALIZED ({features_sql("new_readings", "model_fences")})
SELECT request_id, rank_no, neighbour AS reading_id, distance
FROM ({_nearest("asked", "request_id", "featured", "reading_id")})"""

HIDDEN_SPIKES = f"""
WITH {DETECTED},
clipped_counts AS (
    SELECT reading_id, count(*)::INTEGER AS n_clipped
    FROM channel_values JOIN model_fences USING (channel) WHERE x < lo OR x > hi GROUP BY reading_id
),
spikes AS MATERIALIZED ({magnitudes_sql("clean SEMI JOIN clipped_counts USING (reading_id)")})
SELECT reading_id, n_clipped, factors.lof_score AS lof_clipped, unclipped.lof_score AS lof_unclipped,
       lof_unclipped < threshold AND lof_clipped >= threshold AS is_hidden
FROM clipped_counts JOIN factors USING (reading_id) JOIN ({_lof_score_sql("spikes")}) unclipped USING (reading_id)
JOIN model_thresholds ON score_name = 'lof'"""
