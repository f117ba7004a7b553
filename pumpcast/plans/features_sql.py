"""DuckDB SQL equivalents of the feature queries that do not require an eigendecomposition."""

_STEPS_CTE = """
raw_steps AS (
    SELECT window_id, context_len, split_name, unnest(range(context_len))::INTEGER AS step_no, unnest(x) AS step
    FROM window_archive),
steps AS (
    SELECT *, step[1] AS glucose, step[2] AS basal, step[3] AS meal, step[4] AS bolus,
        list_sum(list_transform(
            list_reverse(list(step[3] + step[4]) OVER (PARTITION BY window_id ORDER BY step_no ROWS 47 PRECEDING)),
            lambda dose, i: dose * (1 - (i - 1) / 48))) AS iob
    FROM raw_steps)"""

_SCALED_CTE = f"""{_STEPS_CTE},
cells AS (
    SELECT window_id, context_len, split_name, step_no, unnest(['glucose', 'basal', 'meal', 'bolus', 'iob']) AS channel,
        unnest([glucose, basal, meal, bolus, iob]) AS amount
    FROM steps
    UNION ALL
    SELECT window_id, context_len, split_name, (context_len + unnest(range(12)))::INTEGER, 'target', unnest(y)
    FROM window_archive),
scalers AS (
    SELECT context_len, channel, count(*) AS n_values, favg(amount) AS mean_value,
        if(min(amount) = max(amount), 1, stddev_pop(amount)) AS scale_value
    FROM cells WHERE split_name = 'train' GROUP BY context_len, channel),
scaled AS (SELECT *, (amount - mean_value) / scale_value AS z FROM cells JOIN scalers USING (context_len, channel))"""

_DOSE_COLUMNS = ", ".join(
    f"max(z) FILTER (channel = '{dose}') AS {dose}"
    for dose in ("basal", "meal", "bolus")
)

FIT_SCALERS = f"WITH {_SCALED_CTE} SELECT * FROM scalers"

STANDARDIZE_DATASET = f"""
WITH {_SCALED_CTE}
SELECT window_id, step_no, context_len, split_name, max(z) FILTER (channel IN ('glucose', 'target')) AS glucose,
    {_DOSE_COLUMNS}
FROM scaled GROUP BY window_id, step_no, context_len, split_name"""

PREPARE_FEATURES_IOB = f"""
WITH {_SCALED_CTE}
SELECT window_id, step_no, max(amount) FILTER (channel = 'iob') AS iob_units,
    max(z) FILTER (channel = 'glucose') AS glucose, {_DOSE_COLUMNS}, max(z) FILTER (channel = 'iob') AS iob
FROM scaled WHERE channel <> 'target' GROUP BY window_id, step_no"""

PREPARE_TRAINING_TENSORS = f"""
WITH inputs AS (
    SELECT window_id, list([glucose, basal, meal, bolus, iob] ORDER BY step_no) AS x
    FROM ({PREPARE_FEATURES_IOB}) GROUP BY window_id),
targets AS (
    SELECT window_id, context_len, split_name, list(glucose ORDER BY step_no) AS y
    FROM ({STANDARDIZE_DATASET}) WHERE step_no >= context_len GROUP BY 1, 2, 3)
SELECT window_id, context_len, split_name, x, y FROM inputs JOIN targets USING (window_id)"""

APPLY_STORED_TRANSFORMS = f"""
WITH {_STEPS_CTE},
scaled AS (
    SELECT model_id, window_id, step_no, pca_center, pca_loadings,
        list_transform(if(uses_iob, list_append(step, iob), step), lambda v, i: (v - x_mean[i]) / x_scale[i]) AS z
    FROM steps JOIN stored_models USING (context_len) WHERE is_released AND split_name = 'test')
SELECT model_id, window_id, step_no, coalesce(list_transform(pca_loadings, lambda component:
    list_sum(list_transform(component, lambda loading, i: loading * (z[i] - pca_center[i])))), z) AS inputs
FROM scaled"""
