"""DuckDB SQL equivalents of the forecast evaluation queries."""

IS_USABLE = "len(predicted_cgm) = 12 AND len(list_filter(predicted_cgm, lambda v: isfinite(v))) = 12"

ERROR_MEASURES = """avg(abs(actual - predicted)) AS mae, sqrt(avg(pow(actual - predicted, 2))) AS rmse,
    100 * avg(abs((actual - predicted) / (actual + 1e-8))) AS ape"""

_LATEST_CTE = f"""
latest AS (
    SELECT run_id, window_id, forecast_id, scored_at, predicted_cgm FROM forecast_log WHERE {IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY run_id, window_id ORDER BY scored_at DESC, forecast_id DESC) = 1)"""

_PAIRS_CTE = f"""{_LATEST_CTE},
matched AS (
    SELECT latest.*, sweep_id, variant_name, r.context_len, ptid, x, y,
        list_sum(list_transform(y, lambda actual, i: abs(actual - predicted_cgm[i]::DOUBLE))) / 12 AS own_mae
    FROM latest JOIN training_runs r USING (run_id) JOIN window_archive USING (window_id)),
pairs AS (
    SELECT run_id, window_id, forecast_id, variant_name, context_len, ptid, x[-1][1] AS last_glucose,
        unnest(range(1, 13))::INTEGER AS steps_ahead, unnest(y) AS actual, unnest(predicted_cgm)::DOUBLE AS predicted
    FROM matched)"""

APPEND_SCORED_BATCHES = (
    "SELECT *, date_trunc('month', scored_at)::DATE AS batch_month FROM forecast_log"
)

UPSERT_LATEST_FORECASTS = f"WITH {_LATEST_CTE} SELECT * FROM latest"

AUDIT_FORECAST_LOG = f"""
WITH verdicts AS (
    SELECT DISTINCT forecast_id, CASE WHEN ({IS_USABLE}) IS NOT TRUE THEN 'unusable'
        WHEN run_id NOT IN (SELECT run_id FROM training_runs) THEN 'run'
        WHEN window_id NOT IN (SELECT window_id FROM window_archive) THEN 'window' END AS fault
    FROM forecast_log)
SELECT count(*) AS n_forecasts, count(*) FILTER (fault = 'unusable') AS n_unusable,
    count(*) FILTER (fault = 'run') AS n_unknown_run, count(*) FILTER (fault = 'window') AS n_unknown_window
FROM verdicts"""

ALIGN_FORECASTS = f"""
WITH {_PAIRS_CTE}
SELECT run_id, window_id, steps_ahead, forecast_id, actual AS actual_cgm, predicted AS predicted_cgm,
    actual - predicted AS residual
FROM pairs"""

FORECAST_METRICS = f"""
WITH {_PAIRS_CTE}
SELECT run_id, r.variant_name, r.context_len, count(DISTINCT window_id) AS n_windows, {ERROR_MEASURES}
FROM training_runs r LEFT JOIN pairs USING (run_id) GROUP BY 1, 2, 3"""

ERRORS_BY_HORIZON = f"""
WITH {_PAIRS_CTE}
SELECT variant_name, context_len, 5 * steps_ahead AS minutes_ahead, count(*) AS n_forecasts, {ERROR_MEASURES},
    avg(abs(actual - last_glucose)) AS persistence_mae
FROM pairs GROUP BY 1, 2, 3"""

ERRORS_BY_PATIENT = f"""
WITH {_PAIRS_CTE}, volume AS (SELECT ptid, count(*) AS n_archive_windows FROM window_archive GROUP BY ptid)
SELECT p.ptid, variant_name, n_archive_windows, count(DISTINCT forecast_id) AS n_forecasts, {ERROR_MEASURES}
FROM pairs p JOIN volume v ON p.ptid IS NOT DISTINCT FROM v.ptid GROUP BY 1, 2, 3"""

ERRORS_BY_GLUCOSE_RANGE = f"""
WITH {_PAIRS_CTE}
SELECT variant_name, context_len,
    CASE WHEN actual < 70 THEN 'low' WHEN actual > 180 THEN 'high' ELSE 'in_range' END AS glucose_range,
    count(*) AS n_steps, {ERROR_MEASURES}, avg(actual - predicted) AS bias
FROM pairs GROUP BY 1, 2, 3"""

RANK_VARIANTS = f"""
WITH {_PAIRS_CTE},
errors AS (SELECT variant_name, context_len, {ERROR_MEASURES} FROM pairs GROUP BY 1, 2),
results AS (
    SELECT context_len, unnest(['mae', 'rmse', 'ape']) AS metric, variant_name, unnest([mae, rmse, ape]) AS metric_value
    FROM errors
    UNION ALL
    SELECT context_len, 'epoch_seconds', variant_name, avg(epoch_seconds)
    FROM (SELECT DISTINCT run_id, epoch_no, epoch_seconds FROM epoch_log) JOIN training_runs USING (run_id)
    GROUP BY context_len, variant_name)
SELECT *, (rank() OVER (PARTITION BY context_len, metric ORDER BY metric_value))::INTEGER AS place
FROM results WHERE metric_value IS NOT NULL"""

COMPARE_WITH_BASELINE = f"""
WITH {_PAIRS_CTE}
SELECT v.variant_name, context_len, count(*) AS n_pairs, count(*) FILTER (v.own_mae < b.own_mae) AS n_better,
    count(*) FILTER (v.own_mae > b.own_mae) AS n_worse, avg(v.own_mae) AS variant_mae, avg(b.own_mae) AS baseline_mae
FROM matched v JOIN matched b USING (sweep_id, context_len, window_id)
WHERE v.variant_name <> 'baseline' AND b.variant_name = 'baseline' GROUP BY 1, 2"""

WORST_FORECASTS = f"""
WITH {_PAIRS_CTE}
SELECT variant_name, context_len,
    (row_number() OVER (PARTITION BY variant_name, context_len ORDER BY own_mae DESC, forecast_id))::INTEGER AS place,
    forecast_id, run_id, window_id, own_mae AS mae, list_transform(x, lambda step: step[1]) AS context_cgm,
    y AS actual_cgm, predicted_cgm::DOUBLE[] AS predicted_cgm
FROM matched QUALIFY place <= 10"""
