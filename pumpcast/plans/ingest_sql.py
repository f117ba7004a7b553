"""DuckDB SQL equivalents of the ingestion queries, plus the parsing CTEs shared with the other SQL modules."""

_HEADER = "PtID|DeviceDtTm|CGMVal|BasalDelivPrev|MealBolus|BolusDelivPrev|PumpSerial"
_TIMESTAMP_PATTERN = (
    "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) ([AP])M"
)


def build_readings_cte(log_table: str) -> str:
    """Build the CTEs ``timed`` (all rows of ``log_table`` with a parsed ``ts``) and ``readings``."""
    return f"""
time_parts AS (
    SELECT *, regexp_full_match(devicedttm, '{_TIMESTAMP_PATTERN}') AS is_shaped,
        list_transform(string_split_regex(devicedttm, '[/ :]'), lambda part: TRY_CAST(part AS INTEGER)) AS p
    FROM {log_table}),
timed AS (
    SELECT *, CASE WHEN is_shaped AND p[3] >= 1 AND p[4] BETWEEN 1 AND 12 AND p[5] < 60 AND p[6] < 60 THEN
        TRY(make_timestamp(p[3], p[1], p[2], p[4] % 12 + if(devicedttm LIKE '%PM', 12, 0), p[5], p[6])) END AS ts
    FROM time_parts),
readings AS (
    SELECT *, ts::DATE AS log_date, cgmval AS glucose, coalesce(basaldelivprev, 0) AS basal,
        coalesce(mealbolus, 0) AS meal, coalesce(bolusdelivprev, 0) AS bolus
    FROM timed WHERE ts IS NOT NULL)"""


READINGS_CTE = build_readings_cte("device_log")

ACCEPTED_LINES_CTE = f"""
split_lines AS (
    SELECT line_text, list_transform(string_split(line_text, '|'), lambda field: nullif(field, '')) AS f
    FROM export_lines WHERE line_text NOT IN ('', '{_HEADER}')),
accepted AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS ptid, f[2] AS devicedttm, TRY_CAST(f[3] AS DOUBLE) AS cgmval,
        TRY_CAST(f[4] AS DOUBLE) AS basaldelivprev, TRY_CAST(f[5] AS DOUBLE) AS mealbolus,
        TRY_CAST(f[6] AS DOUBLE) AS bolusdelivprev, f[7] AS pump_serial
    FROM split_lines
    WHERE regexp_full_match(coalesce(f[1], '0'), '[0-9]{{1,18}}')
        AND len(list_filter(f[3:6], lambda field: NOT regexp_full_match(field, '-?[0-9]+([.][0-9]+)?'))) = 0)"""

INGEST_DEVICE_EXPORT = f"WITH {ACCEPTED_LINES_CTE} SELECT * FROM accepted"

QUARANTINED_EXPORT_LINES = f"""
WITH {ACCEPTED_LINES_CTE}
SELECT line_text, list_filter(
    ['bad_ptid', NULL, 'bad_cgmval', 'bad_basaldelivprev', 'bad_mealbolus', 'bad_bolusdelivprev'],
    lambda fault, i: i <> 2 AND NOT regexp_full_match(f[i], if(i = 1, '[0-9]{{1,18}}', '-?[0-9]+([.][0-9]+)?'))
)[1] AS reason
FROM split_lines WHERE reason IS NOT NULL"""

INFER_EXPORT_TYPES = f"""
WITH fields AS (
    SELECT file_id, string_split('{_HEADER}', '|')[i] AS column_name,
        CASE WHEN line_text NOT IN ('', '{_HEADER}') THEN coalesce(string_split(line_text, '|')[i], '') END AS field
    FROM (SELECT *, unnest(range(1, 8)) AS i FROM export_lines)),
counts AS (
    SELECT file_id, column_name, count(*) FILTER (field = '') AS n_empty,
        count(*) FILTER (regexp_full_match(field, '-?[0-9]+')) AS n_integer,
        count(*) FILTER (regexp_full_match(field, '-?[0-9]+[.][0-9]+')) AS n_decimal,
        count(field) - n_empty - n_integer - n_decimal AS n_text
    FROM fields GROUP BY file_id, column_name)
SELECT *, CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
    WHEN n_decimal > 0 THEN 'double' ELSE 'integer' END AS inferred_type
FROM counts"""

BRONZE_CLEANSE = """
SELECT ptid, devicedttm, cgmval, basaldelivprev, mealbolus, bolusdelivprev
FROM device_log WHERE ptid IS NOT NULL AND devicedttm IS NOT NULL AND cgmval IS NOT NULL"""

TIMESTAMP_AUDIT = f"""
WITH {READINGS_CTE}
SELECT ptid, count(*) AS n_rows, count(*) FILTER (devicedttm IS NULL) AS n_null,
    count(*) FILTER (NOT is_shaped) AS n_wrong_shape, count(*) FILTER (is_shaped AND ts IS NULL) AS n_impossible,
    count(ts) AS n_valid, min(ts) AS first_ts, max(ts) AS last_ts
FROM timed GROUP BY ptid"""

COUNT_VALID_ROWS = (
    f"WITH {READINGS_CTE} SELECT count(*) AS n_rows, count(ts) AS n_valid FROM timed"
)

PREVIEW_READINGS = f"""
WITH {READINGS_CTE}
SELECT ts, recid, ptid, glucose, basal, meal, bolus FROM readings ORDER BY ts, recid LIMIT 5"""

EXPORT_ORDERED_READINGS = f"""
WITH {READINGS_CTE}
SELECT row_number() OVER (ORDER BY ptid NULLS FIRST, ts, recid) AS row_no,
    recid, ptid, ts, log_date, glucose, basal, meal, bolus
FROM readings"""
