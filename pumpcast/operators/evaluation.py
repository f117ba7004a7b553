"""Join forecasts to measured glucose values and build error reports from the result.

The runs and windows tables both grow with the data, so neither gets a broadcast hint. Each lookup is an equi-join
on a unique key, salted when the data is skewed toward a run or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.domain import HORIZON, READING_MINUTES
from pumpcast.functions.arrays import all_finite, glucose_series, last_glucose
from pumpcast.functions.metrics import (
    error_metrics,
    persistence_mae,
    residual,
    window_mae,
)
from pumpcast.operators.hot_keys import salted_join
from pumpcast.operators.joins import broadcast_if_small, null_safe_join
from pumpcast.operators.quantiles import estimate_percentiles

STUDY_CELL = ("variant_name", "context_len")
FORECAST_KEY = ("run_id", "window_id")
FORECAST_RECENCY_COLUMNS = ("scored_at", "forecast_id")

# The clinical target range for glucose, in mg/dL.
LOW_GLUCOSE = 70
HIGH_GLUCOSE = 180


def is_valid_forecast(horizon: int = HORIZON) -> Column:
    """Check whether a logged forecast has exactly ``horizon`` values, all finite."""
    return all_finite("predicted_cgm") & (F.size("predicted_cgm") == horizon)


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest valid forecast per run and window, ignoring any newer invalid forecasts."""
    latest_record = F.max_by(
        F.struct("forecast_id", "scored_at", "predicted_cgm"),
        F.struct(*FORECAST_RECENCY_COLUMNS),
    )
    latest = (
        forecast_log.filter(is_valid_forecast())
        .groupBy(*FORECAST_KEY)
        .agg(latest_record.alias("newest"))
    )
    return latest.select(*FORECAST_KEY, "newest.*")


def join_ground_truth(
    forecasts: DataFrame, windows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add the window's ``ptid``, ``y`` and ``last_glucose``, dropping forecasts with no matching window.

    Pass the upstream forecast log as ``source`` to detect hot keys there and avoid computing ``forecasts`` twice.
    """
    ground_truth = windows.select(
        "window_id", "ptid", "y", last_glucose("x").alias("last_glucose")
    )
    return salted_join(forecasts, ground_truth, "window_id", ["run_id"], source=source)


def join_runs(
    df: DataFrame,
    runs: DataFrame,
    salt_cols: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the run's ``sweep_id``, ``variant_name`` and ``context_len``, dropping rows with no matching run.

    If ``run_id`` may be skewed, pass columns that vary within a run as ``salt_cols`` to enable salting. Hot keys are
    detected in the upstream ``source``, if given.
    """
    runs = runs.select("run_id", "sweep_id", *STUDY_CELL)
    return (
        salted_join(df, runs, "run_id", salt_cols, source=source)
        if salt_cols
        else df.join(runs, "run_id")
    )


def match_forecasts(
    forecast_log: DataFrame, windows: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the forecasts used in reports: the latest valid forecasts, inner-joined to their windows and runs."""
    forecasts = join_ground_truth(
        get_latest_forecasts(forecast_log), windows, forecast_log
    )
    return join_runs(forecasts, runs, ["window_id"], forecast_log)


def audit_forecasts(
    forecast_log: DataFrame, windows: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one row counting distinct logged forecasts and exclusions, attributed to the first failed check."""
    forecasts = forecast_log.select(
        "forecast_id", *FORECAST_KEY, is_valid_forecast().alias("usable")
    ).distinct()
    for lookup_df, join_key, flag_col in (
        (runs, "run_id", "has_run"),
        (windows, "window_id", "has_window"),
    ):
        known_keys = lookup_df.select(join_key, F.lit(True).alias(flag_col))
        forecasts = salted_join(
            forecasts, known_keys, join_key, ["forecast_id"], "left", forecast_log
        )
    return forecasts.selectExpr(
        "count(*) as n_forecasts",
        "count_if(not usable) as n_unusable",
        "count_if(usable and has_run is null) as n_unknown_run",
        "count_if(usable and has_run and has_window is null) as n_unknown_window",
    )


def explode_forecast_steps(forecasts: DataFrame) -> DataFrame:
    """Explode to one row per step: 1-based ``steps_ahead``, ``predicted_cgm`` and, if ``y`` exists, ``actual_cgm``."""
    steps = forecasts.select("*", F.posexplode("predicted_cgm").alias("_i", "_value"))
    columns = {
        "steps_ahead": F.col("_i") + 1,
        "predicted_cgm": F.col("_value").cast("double"),
    }
    if "y" in forecasts.columns:
        columns["actual_cgm"] = F.get("y", "_i")
    return steps.withColumns(columns).drop("_i", "_value", "y")


def forecast_count() -> Column:
    """Return an aggregate expression that counts forecasts from their exploded steps."""
    return F.count_if(F.col("steps_ahead") == 1)


def compute_error_metrics(
    forecasts: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_windows``, ``mae``, ``rmse``, ``ape`` and any ``extra_aggs`` over all steps in each group."""
    return (
        explode_forecast_steps(forecasts)
        .groupBy(*group_cols)
        .agg(forecast_count().alias("n_windows"), *error_metrics(), *extra_aggs)
    )


def pool_error_metrics(errors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up ``compute_error_metrics`` output, equivalent to computing the metrics over the combined forecasts."""
    weight = F.col("n_windows")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    return errors.groupBy(*group_cols).agg(
        F.sum(weight).alias("n_windows"),
        weighted_mean(F.col("mae")).alias("mae"),
        F.sqrt(weighted_mean(F.col("rmse") * F.col("rmse"))).alias("rmse"),
        weighted_mean(F.col("ape")).alias("ape"),
    )


def add_error_metrics(df: DataFrame, forecasts: DataFrame, join_key: str) -> DataFrame:
    """Add error metrics to each run or model. Those without forecasts get zero windows and null metrics."""
    return df.join(
        compute_error_metrics(forecasts, [join_key]), join_key, "left"
    ).fillna(0, ["n_windows"])


def errors_by_horizon(matched: DataFrame) -> DataFrame:
    """Compute error metrics and the persistence baseline MAE per variant, context length and minutes ahead."""
    minutes_ahead = (F.col("steps_ahead") * READING_MINUTES).alias("minutes_ahead")
    return (
        explode_forecast_steps(matched)
        .groupBy(*STUDY_CELL, minutes_ahead)
        .agg(F.count("*").alias("n_forecasts"), *error_metrics(), persistence_mae())
    )


def errors_by_patient(matched: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute error metrics per patient and variant, plus the patient's window count, including unscored windows."""
    errors = compute_error_metrics(matched, ["ptid", "variant_name"]).withColumnRenamed(
        "n_windows", "n_forecasts"
    )
    window_counts = windows.groupBy("ptid").agg(F.count("*").alias("n_archive_windows"))
    return null_safe_join(errors, window_counts, ["ptid"]).select(
        "ptid", "variant_name", "n_archive_windows", *errors.columns[2:]
    )


def errors_by_glucose_range(matched: DataFrame) -> DataFrame:
    """Compute error metrics and bias for low, in-range and high actual glucose. Negative bias means overprediction."""
    actual = F.col("actual_cgm")
    glucose_range = (
        F.when(actual < LOW_GLUCOSE, "low")
        .when(actual > HIGH_GLUCOSE, "high")
        .otherwise("in_range")
    )
    return (
        explode_forecast_steps(matched)
        .groupBy(*STUDY_CELL, glucose_range.alias("glucose_range"))
        .agg(
            F.count("*").alias("n_steps"),
            *error_metrics(),
            F.avg(residual()).alias("bias"),
        )
    )


def error_percentiles(
    matched: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute error per variant and context length."""
    errors = explode_forecast_steps(matched).withColumn("error", F.abs(residual()))
    return estimate_percentiles(errors, STUDY_CELL, "error", percentiles)


def rank_variants(results: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Rank variants per context length on each metric column in ascending order. Ties share a rank."""
    values = results.unpivot(list(STUDY_CELL), list(metrics), "metric", "metric_value")
    values = values.filter(F.isnotnull("metric_value"))
    rank = F.rank().over(
        Window.partitionBy("context_len", "metric").orderBy("metric_value")
    )
    return values.select(
        "context_len", "metric", "variant_name", "metric_value", rank.alias("place")
    )


def compare_with_baseline(matched: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Compute each variant's win/loss counts and mean MAE against its sweep's baseline run on the same windows.

    A sweep has one run per variant and context length, so each window function partition has only a few rows.
    """
    is_baseline = F.col("variant_name") == baseline
    variant_mae = F.col("own_mae")
    baseline_mae = F.col("base_mae")
    window_spec = Window.partitionBy("sweep_id", "context_len", "window_id")
    errors = matched.select(
        "sweep_id", "window_id", *STUDY_CELL, window_mae().alias("own_mae")
    )
    pairs = errors.withColumn(
        "base_mae", F.max(F.when(is_baseline, variant_mae)).over(window_spec)
    )
    return (
        pairs.filter(~is_baseline & baseline_mae.isNotNull())
        .groupBy(*STUDY_CELL)
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(variant_mae < baseline_mae).alias("n_better"),
            F.count_if(variant_mae > baseline_mae).alias("n_worse"),
            F.avg(variant_mae).alias("variant_mae"),
            F.avg(baseline_mae).alias("baseline_mae"),
        )
    )


def worst_forecasts(matched: DataFrame, windows: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` highest-MAE forecasts per variant and context length, with context and ground truth.

    Each task emits only its local top ``n``, and contexts are joined only to the final selection.
    """
    rank = F.row_number().over(
        Window.partitionBy(*STUDY_CELL).orderBy(F.desc("mae"), "forecast_id")
    )
    ranked = matched.withColumn("mae", window_mae()).withColumn("place", rank)
    report_cols = [*STUDY_CELL, "place", "forecast_id", *FORECAST_KEY, "mae"]
    worst = broadcast_if_small(
        ranked.filter(F.col("place") <= n).select(*report_cols, "predicted_cgm")
    )
    return (
        windows.select("window_id", "x", "y")
        .join(worst, "window_id")
        .select(
            *report_cols,
            glucose_series("x").alias("context_cgm"),
            F.col("y").alias("actual_cgm"),
            F.col("predicted_cgm").cast("array<double>"),
        )
    )
