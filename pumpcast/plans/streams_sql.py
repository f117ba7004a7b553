"""DuckDB SQL equivalents of the final outputs of the streaming jobs that do not require a model."""

from pumpcast.plans.datasets_sql import WINDOWS_CTE, build_steps_cte
from pumpcast.plans.evaluation_sql import ERROR_MEASURES, IS_USABLE
from pumpcast.plans.ingest_sql import (
    ACCEPTED_LINES_CTE,
    READINGS_CTE,
    build_readings_cte,
)

STREAM_CLEAN_READINGS = f"""
WITH {ACCEPTED_LINES_CTE}, {build_readings_cte("accepted")}
SELECT ptid, ts, log_date, glucose, basal, meal, bolus FROM readings"""

STREAM_WINDOWS = f"""
WITH {READINGS_CTE}, {build_steps_cte([30])}, {WINDOWS_CTE}
SELECT ptid, log_date, window_no, start_ts, x, y FROM windows"""

STREAM_CURRENT_IOB = f"""
WITH {READINGS_CTE},
aged AS (SELECT *, row_number() OVER (PARTITION BY ptid ORDER BY ts DESC, recid DESC) - 1 AS age FROM readings)
SELECT ptid, count(*) AS n_readings, max(ts) AS last_ts,
    arg_min(glucose, age) FILTER (glucose IS NOT NULL) AS last_glucose,
    sum((meal + bolus) * (1 - age / 48)) FILTER (age < 48) AS iob
FROM aged GROUP BY ptid"""

STREAM_ERROR_MONITOR = f"""
WITH forecasts AS (SELECT DISTINCT ON (forecast_id) * FROM forecast_log WHERE {IS_USABLE}),
pairs AS (
    SELECT forecast_id, scored_at::DATE AS scored_date, variant_name, unnest(y) AS actual,
        unnest(predicted_cgm)::DOUBLE AS predicted
    FROM forecasts JOIN training_runs USING (run_id) JOIN window_archive USING (window_id))
SELECT scored_date, variant_name, count(DISTINCT forecast_id) AS n_forecasts, {ERROR_MEASURES}
FROM pairs GROUP BY 1, 2"""
