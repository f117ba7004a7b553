"""DuckDB reference SQL for the dataset queries."""

from pumpcast.plans.ingest_sql import (
    ACCEPTED_LINES_CTE,
    READINGS_CTE,
    build_readings_cte,
)


def build_steps_cte(context_lengths: list[int], tie_break: str = "recid") -> str:
    """Build the ``numbered`` and ``steps`` CTEs. ``steps`` has one row per reading and context length."""
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ptid, log_date ORDER BY ts, {tie_break}) AS reading_no FROM readings),
steps AS (
    SELECT *, ((reading_no - 1) // (context_len + 12))::INTEGER AS window_no,
        ((reading_no - 1) % (context_len + 12))::INTEGER AS step_no
    FROM (SELECT *, unnest({context_lengths}) AS context_len FROM numbered))"""


WINDOWS_CTE = """
windows AS (
    SELECT context_len, ptid, log_date, window_no, min(ts) AS start_ts,
        list([glucose, basal, meal, bolus] ORDER BY step_no) FILTER (step_no < context_len) AS x,
        list(glucose ORDER BY step_no) FILTER (step_no >= context_len) AS y
    FROM steps GROUP BY context_len, ptid, log_date, window_no HAVING count(glucose) = context_len + 12)"""

_DATASET_CTE = f"""{WINDOWS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY context_len ORDER BY start_ts, ptid NULLS FIRST, window_no) AS place,
        count(*) OVER (PARTITION BY context_len) AS n
    FROM windows),
dataset AS (
    SELECT *, CASE WHEN place <= n * 8 // 10 THEN 'train' WHEN place <= n * 8 // 10 + n // 10 THEN 'val'
        ELSE 'test' END AS split_name
    FROM ranked)"""

BUILD_DATASET = f"""
WITH {READINGS_CTE}, {build_steps_cte([60])}, {_DATASET_CTE}
SELECT ptid, log_date, window_no, start_ts, split_name, x, y FROM dataset"""

BUILD_DATASET_FROM_EXPORT = f"""
WITH {ACCEPTED_LINES_CTE}, {build_readings_cte("accepted")}, {build_steps_cte([120], "glucose NULLS FIRST, basal, meal, bolus")},
{_DATASET_CTE}
SELECT ptid, log_date, window_no, start_ts, split_name, x, y FROM dataset"""

BUILD_STUDY_DATASETS = f"""
WITH {READINGS_CTE}, {build_steps_cte([30, 60, 120])}, {_DATASET_CTE},
splits AS (
    SELECT context_len, unnest(['train', 'val', 'test']) AS split_name
    FROM (SELECT unnest([30, 60, 120]) AS context_len))
SELECT context_len, split_name, count(start_ts) AS n_windows, min(start_ts) AS first_start,
    max(start_ts) AS last_start, avg(list_avg(y)) AS mean_target
FROM splits LEFT JOIN dataset USING (context_len, split_name) GROUP BY context_len, split_name"""

REFRESH_WINDOWS = f"""
WITH {READINGS_CTE}, {build_steps_cte([60])}, {WINDOWS_CTE},
days AS (SELECT ptid, log_date, date_trunc('month', max(received_at))::DATE AS last_load FROM readings GROUP BY 1, 2)
SELECT w.ptid, w.log_date, window_no, start_ts, x, y, last_load
FROM windows w JOIN days d ON w.ptid IS NOT DISTINCT FROM d.ptid AND w.log_date = d.log_date"""

ASSIGN_WINDOW_STEPS = f"""
WITH {READINGS_CTE}, {build_steps_cte([60])}
SELECT ptid, log_date, reading_no, recid, ts, window_no, step_no,
    CASE WHEN count(glucose) OVER (PARTITION BY ptid, log_date, window_no) < 72 THEN 'unused'
        WHEN step_no < 60 THEN 'context' ELSE 'target' END AS step_role
FROM steps"""

WINDOW_YIELD = f"""
WITH {READINGS_CTE}, {build_steps_cte([30, 60, 120])},
blocks AS (
    SELECT ptid, context_len, count(*) AS n, count(*) = context_len + 12 AS is_full,
        count(glucose) = count(*) AS is_whole
    FROM steps GROUP BY ptid, context_len, log_date, window_no),
patients AS (
    SELECT ptid, context_len, sum(n)::BIGINT AS n_readings, count(*) FILTER (is_full AND is_whole) AS n_windows,
        count(*) FILTER (is_full AND NOT is_whole) AS n_voided, sum(if(is_full, 0, n))::BIGINT AS n_leftover
    FROM blocks GROUP BY ptid, context_len)
SELECT *, n_windows / nullif(sum(n_windows) OVER (PARTITION BY context_len), 0) AS window_share FROM patients"""

WINDOW_TIME_GAPS = f"""
WITH {READINGS_CTE}, {build_steps_cte([60])},
gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY ptid, log_date, window_no ORDER BY step_no), ts) AS gap
    FROM steps)
SELECT ptid, log_date, window_no, sum(gap)::BIGINT AS span_seconds, min(gap) AS min_gap_seconds,
    max(gap) AS max_gap_seconds, count(*) FILTER (gap = 0) AS n_same_time
FROM gaps GROUP BY ptid, log_date, window_no HAVING count(glucose) = 72"""

SINGLE_DAY_WINDOWS = """
SELECT window_id, context_len, split_name, ptid, first_ts::DATE AS log_date
FROM window_archive WHERE first_ts::DATE = last_ts::DATE"""

SPLIT_SUMMARY = """
SELECT context_len, split_name, count(*) AS n_windows, max(len(x))::INTEGER AS n_steps,
    max(len(x[1]))::INTEGER AS n_channels, max(len(y))::INTEGER AS n_targets
FROM window_archive GROUP BY context_len, split_name"""

STORE_AND_LOAD_SPLIT = """
SELECT window_id, context_len, len(x)::INTEGER AS n_steps, len(x[1])::INTEGER AS n_channels,
    len(y)::INTEGER AS n_targets, x::FLOAT[][] AS x, y::FLOAT[] AS y
FROM window_archive WHERE split_name = 'train'"""
