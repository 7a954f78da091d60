"""DuckDB reference SQL for the queries in :mod:`stridemill.queries.intake`."""

from stridemill.layout import CHANNELS, LABELS
from stridemill.queries.inputs_sql import IS_CLEAN, parse_decimal, format_each

_REQUIRED = [*CHANNELS, "Activity", "subject"]

_UPLOADS = rf"""
split_files AS (
    SELECT upload_id,
           list_filter(
               string_split_regex(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n'), lambda l: l <> ''
           ) AS lines
    FROM csv_uploads
),
records AS MATERIALIZED (
    SELECT upload_id, line_no,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS fields
    FROM (SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split_files)
),
headers AS (
    SELECT upload_id, coalesce(fields, []) AS written,
           list_transform(coalesce(fields, []), lambda f: regexp_replace(f, '^([ag][lr])([xyz])$', '\1_\2')) AS names
    FROM csv_uploads LEFT JOIN (FROM records WHERE line_no = 1) USING (upload_id)
),
findings AS (
    SELECT *,
           list_filter({_REQUIRED}, lambda r: NOT list_contains(names, r)) AS missing,
           list_filter({_REQUIRED}, lambda r: len(list_filter(names, lambda f: f = r)) > 1) AS doubled
    FROM headers
),
texts AS (
    SELECT upload_id, {format_each("nullif(fields[list_position(names, '{c}')], '') AS {c}", _REQUIRED)}
    FROM records JOIN findings USING (upload_id)
    WHERE line_no > 1 AND len(missing) = 0 AND len(doubled) = 0
),
typed AS (
    SELECT * REPLACE (CASE WHEN activity = floor(activity) THEN try_cast(activity AS INTEGER) END AS activity)
    FROM (
        SELECT upload_id, {", ".join(f"{parse_decimal(c)} AS {c}" for c in (*CHANNELS, "activity"))}, subject FROM texts
    )
)"""

RAW_TABLE = f"WITH {_UPLOADS} SELECT * FROM typed WHERE {IS_CLEAN}"

HEADER_VALIDATION = f"""
WITH {_UPLOADS}
SELECT upload_id,
       len(list_filter(written, lambda f: regexp_full_match(f, '[ag][lr][xyz]')))::INTEGER AS renamed,
       coalesce(array_to_string(missing, ','), '') AS missing,
       coalesce(array_to_string(doubled, ','), '') AS doubled,
       coalesce(array_to_string(list_filter(names, lambda f: NOT list_contains({_REQUIRED}, f)), ','), '') AS extra,
       len(findings.missing) + len(findings.doubled) = 0 AS accepted
FROM findings"""

_CAST_COUNTS = """
SELECT '{c}' AS column_name, n_lines, n_lines - n_present AS n_absent, n_present - n_valid AS n_unreadable, n_valid
FROM (SELECT count(*) AS n_lines, count({c}) AS n_present FROM texts), (SELECT count({c}) AS n_valid FROM typed)"""

CAST_COUNTS = (
    f"WITH {_UPLOADS} {format_each(_CAST_COUNTS, CHANNELS + LABELS, ' UNION ALL ')}"
)

_MISSING_NUMBERS = """
    SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null,
           count(*) FILTER (isnan({c})) AS n_nan, count(*) FILTER (isinf({c})) AS n_infinite
    FROM readings"""

MISSING_VALUES = f"""
SELECT *, n_null + n_nan + n_infinite AS n_missing FROM (
    {format_each(_MISSING_NUMBERS, CHANNELS, " UNION ALL ")}
    UNION ALL {format_each("SELECT '{c}', count(*) - count({c}), 0, 0 FROM readings", LABELS, " UNION ALL ")}
)"""

COMPLETENESS_CHECK = f"""
SELECT count(*) AS n_total, count(*) FILTER ({IS_CLEAN}) AS n_clean, n_total - n_clean AS n_dropped,
       1000000::BIGINT AS minimum, n_clean > 1000000 AS passed
FROM readings"""
