"""DuckDB reference SQL for the cohort and insulin queries."""

from pumpcast.plans.datasets_sql import build_steps_cte
from pumpcast.plans.ingest_sql import READINGS_CTE

_PATIENTS_CTE = f"""{READINGS_CTE},
patients AS (SELECT ptid, count(*) AS n FROM readings WHERE glucose IS NOT NULL GROUP BY ptid)"""

COHORT_SUMMARY = f"""
WITH {_PATIENTS_CTE}
SELECT count(*) AS n_patients, coalesce(sum(n), 0)::BIGINT AS n_readings, min(n) AS min_readings,
    max(n) AS max_readings, avg(n) AS mean_readings
FROM patients"""

READINGS_PER_PATIENT = (
    f"WITH {_PATIENTS_CTE} SELECT ptid, n AS n_readings FROM patients"
)

READINGS_DISTRIBUTION = f"""
WITH {_PATIENTS_CTE}
SELECT n // 250 * 250 AS bin_start, count(*) AS n_patients, sum(n)::BIGINT AS n_readings FROM patients GROUP BY 1"""

DAILY_DOSE_SUMMARY = f"""
WITH {READINGS_CTE}
SELECT ptid, log_date, count(*) AS n_readings, avg(glucose) AS mean_glucose,
    sum(basal) AS basal_units, sum(meal) AS meal_units, sum(bolus) AS bolus_units,
    count(*) FILTER (basal > 0) AS n_basal, count(*) FILTER (meal > 0) AS n_meal, count(*) FILTER (bolus > 0) AS n_bolus
FROM readings GROUP BY ptid, log_date"""


def _iob_over(window_spec: str) -> str:
    doses = f"list(meal + bolus) OVER ({window_spec} ROWS 47 PRECEDING)"
    return f"list_sum(list_transform(list_reverse({doses}), lambda dose, i: dose * (1 - (i - 1) / 48)))"


PATIENT_TIMELINE = f"""
WITH {READINGS_CTE}, {build_steps_cte([60])}
SELECT ptid, log_date, reading_no, ts, glucose, basal > 0 AS has_basal, meal > 0 AS has_meal, bolus > 0 AS has_bolus,
    {_iob_over("PARTITION BY ptid, log_date ORDER BY reading_no")} AS iob
FROM numbered"""

IOB_AT_FORECAST_TIME = f"""
WITH {READINGS_CTE}, {build_steps_cte([60])}
SELECT ptid, log_date, window_no, max(ts) FILTER (step_no = 59) AS forecast_ts,
    max(cgmval) FILTER (step_no = 59) AS glucose,
    sum((meal + bolus) * (1 - (59 - step_no) / 48)) FILTER (step_no BETWEEN 12 AND 59) AS iob,
    avg(cgmval) FILTER (step_no >= 60) AS next_hour_glucose
FROM steps GROUP BY ptid, log_date, window_no HAVING count(cgmval) = 72"""

IOB_CARRYOVER = f"""
WITH {READINGS_CTE}, {build_steps_cte([30])}
SELECT ptid, log_date, window_no,
    {_iob_over("PARTITION BY ptid, log_date, window_no ORDER BY reading_no")} AS iob_in_window,
    {_iob_over("PARTITION BY ptid ORDER BY log_date, reading_no")} AS iob_with_history
FROM steps QUALIFY step_no = 29 AND count(glucose) OVER (PARTITION BY ptid, log_date, window_no) = 42"""
