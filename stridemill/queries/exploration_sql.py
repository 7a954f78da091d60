"""DuckDB reference SQL for the queries in :mod:`stridemill.queries.exploration`."""

from stridemill.queries.inputs_sql import IS_CLEAN, READINGS, pct

CHANNEL_PROFILE = f"""
WITH {READINGS}
SELECT *, {pct("outliers", "n")} AS outlier_pct FROM (
    SELECT channel, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value,
           count(*) FILTER (x < lo OR x > hi) AS outliers
    FROM channel_values JOIN own_fences USING (channel) GROUP BY channel
)"""

ACTIVITY_SHARES = f"""
WITH {READINGS}
SELECT activity, count(*) AS n, {pct("count(*)", "sum(count(*)) OVER ()")} AS pct FROM clean GROUP BY activity"""

SUBJECT_COUNTS = f"""
WITH {READINGS}
SELECT subject, count(*) AS n, row_number() OVER (ORDER BY subject) AS list_no FROM clean GROUP BY subject"""

ACTIVITY_BY_SUBJECT = f"""
WITH {READINGS}
SELECT activity, subject, count(reading_id) AS n
FROM (FROM (SELECT DISTINCT activity FROM clean), (SELECT DISTINCT subject FROM clean))
LEFT JOIN clean USING (activity, subject)
GROUP BY ALL"""

CORRELATIONS = f"""
WITH {READINGS}
SELECT a.channel AS channel_a, b.channel AS channel_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN round(corr(a.x, b.x), 3) + 0 END AS correlation
FROM channel_values a JOIN channel_values b USING (reading_id) GROUP BY ALL"""

CHANNELS_BY_ACTIVITY = f"""
WITH {READINGS}
SELECT activity, channel, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM channel_values GROUP BY ALL"""

QUALITY_BY_SUBJECT = f"""
WITH {READINGS},
outlying AS (SELECT reading_id FROM channel_values JOIN own_fences USING (channel) WHERE x < lo OR x > hi)
SELECT *, {pct("n_outlying", "n_clean")} AS outlying_pct FROM (
    SELECT subject, count(*) AS n_rows, count(*) FILTER ({IS_CLEAN}) AS n_clean, n_rows - n_clean AS n_dropped,
           count(*) FILTER (reading_id IN (FROM outlying)) AS n_outlying
    FROM readings WHERE subject IS NOT NULL GROUP BY subject
)"""
