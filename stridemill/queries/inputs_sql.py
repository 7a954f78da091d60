"""Shared DuckDB SQL helpers and input CTEs for the ``*_sql`` modules.

The reference SQL favours readability over performance and shares no logic with the Spark code it validates.
"""

from collections.abc import Iterable

from stridemill.layout import CHANNELS, FEATURES, CHANNELS_BY_MAGNITUDE


def format_each(
    template: str, names: Iterable[str] = FEATURES, separator: str = ", "
) -> str:
    """Format ``template`` for each name and join the results; ``{c}`` is the name and ``{i}`` its 1-based index."""
    return separator.join(
        template.format(c=name, i=i) for i, name in enumerate(names, start=1)
    )


def pct(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half up to two decimal places using integer arithmetic."""
    return f"CAST((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0) AS DOUBLE) / 100"


def parse_decimal(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, returning null if it is invalid."""
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def is_strict_json(expr: str) -> str:
    """Build a JSON validity predicate that also rejects the trailing commas and non-finite numbers DuckDB accepts."""
    without_strings = rf"""regexp_replace({expr}, '"(\\.|[^"\\])*"', '0', 'g')"""
    return rf"(json_valid({expr}) AND NOT regexp_matches({without_strings}, '(?i),\s*[]}}]|nan|inf'))"


def features_sql(source: str, fences: str) -> str:
    """Build a query that clips the channels of ``source`` to the ``fences`` table and adds magnitudes."""
    bound = f"(SELECT {{side}} FROM {fences} WHERE channel = '{{{{c}}}}')"
    clipped = format_each(
        f"least(greatest({{c}}, {bound.format(side='lo')}), {bound.format(side='hi')}) AS {{c}}",
        CHANNELS,
    )
    return magnitudes_sql(f"(SELECT * REPLACE ({clipped}) FROM {source})")


def magnitudes_sql(source: str) -> str:
    """Build a query that adds the vector magnitude of each three-axis sensor to ``source``."""
    magnitudes = (
        f"sqrt({format_each('{c} * {c}', axes, ' + ')}) AS {name}"
        for name, axes in CHANNELS_BY_MAGNITUDE.items()
    )
    return f"SELECT *, {', '.join(magnitudes)} FROM {source}"


def scaled_features_sql(source: str, ranges: str) -> str:
    """Build a query that adds ``_scaled`` features to ``source``, min-max scaled by the one-row ``ranges`` table."""
    scaled = format_each(
        "if({c}_hi = {c}_lo, 0.5, ({c} - {c}_lo) / ({c}_hi - {c}_lo)) AS {c}_scaled"
    )
    return f"SELECT s.*, {scaled} FROM {source} s, {ranges}"


def squared_distance(left: str, right: str, suffix: str = "") -> str:
    """Build SQL for the squared Euclidean distance between the features of two table aliases."""
    diff = f"({left}.{{c}}{suffix} - {right}.{{c}}{suffix})"
    return format_each(f"{diff} * {diff}", separator=" + ")


def quartiles_by(keys: str) -> str:
    """Build a query for the count, quartiles and IQR fences of ``channel_values``, grouped by ``keys``."""
    return f"""
    SELECT {keys}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM channel_values GROUP BY {keys}"""


FINITE_CHANNELS = format_each("isfinite({c})", CHANNELS, " AND ")
IS_CLEAN = f"({FINITE_CHANNELS} AND activity IS NOT NULL AND subject IS NOT NULL)"

READINGS = f"""
clean AS (SELECT * FROM readings WHERE {IS_CLEAN}),
channel_values AS (UNPIVOT clean ON {format_each("{c}", CHANNELS)} INTO NAME channel VALUE x),
own_fences AS MATERIALIZED ({quartiles_by("channel")})"""

FITTED = f"""{READINGS},
fitted AS ({features_sql("clean", "own_fences")}),
own_ranges AS (SELECT {format_each("min({c}) AS {c}_lo, max({c}) AS {c}_hi")} FROM fitted)"""

STORED = f"""{READINGS},
featured AS MATERIALIZED ({features_sql("clean", "model_fences")}),
stored_ranges AS (
    SELECT {format_each("max(lo) FILTER (feature = '{c}') AS {c}_lo, max(hi) FILTER (feature = '{c}') AS {c}_hi")}
    FROM model_ranges
),
clustered AS MATERIALIZED (
    SELECT r.*, c.cluster_id, {squared_distance("r", "c", "_scaled")} AS sq_distance
    FROM ({scaled_features_sql("featured", "stored_ranges")}) r, ({scaled_features_sql("model_centroids", "stored_ranges")}) c
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY sq_distance, c.cluster_id) = 1
)"""

REQUESTS = f"""
requests AS (
    SELECT DISTINCT request_id, subject, coalesce(sent_at, received_at) AS event_time,
           CASE WHEN {is_strict_json("body")} AND regexp_matches(body, '^\\s*[{{]') THEN body END AS body
    FROM score_requests
),
members AS (
    SELECT request_id, m.key AS name, {parse_decimal("(m.value ->> '$')")} AS x
    FROM requests, json_each(body) m
    QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1
),
parsed AS MATERIALIZED (
    SELECT request_id, subject, event_time, body IS NULL AS malformed,
           {format_each("max(x) FILTER (name = '{c}') AS {c}", CHANNELS)}
    FROM requests LEFT JOIN members USING (request_id) GROUP BY ALL
),
new_readings AS (SELECT * FROM parsed WHERE {FINITE_CHANNELS})"""
