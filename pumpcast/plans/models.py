"""Validation, publishing, batch scoring and evaluation of stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpcast.cluster import resolve_output_dir
from pumpcast.jobs.alerts import backtest_alerts
from pumpcast.operators.evaluation import (
    HIGH_GLUCOSE,
    LOW_GLUCOSE,
    explode_forecast_steps,
)
from pumpcast.operators.model_checks import check_models, model_checksums
from pumpcast.operators.model_reports import backtest, evaluate_models, time_inference
from pumpcast.operators.scoring import LARGE_MODEL_PARAMETERS, Scorer, score_windows
from pumpcast.operators.serving import DEFAULT_MODEL
from pumpcast.operators.windows import cut_windows
from pumpcast.sources.catalog import read_log, read_table, repartition_if_needed
from pumpcast.sources.datasets import select_windows
from pumpcast.sources.forecasts import read_forecasts, write_forecasts
from pumpcast.sources.models import ModelStore


def check_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored model's parameters and validate its tensors against its declared architecture."""
    store = ModelStore.from_tables(spark, data_dir)
    return check_models(store.settings, store.weights)


def publish_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each released model as a self-contained artifact and return checksums of the reloaded models."""
    output = resolve_output_dir(spark, output)
    ModelStore.from_tables(spark, data_dir).released().save(output)
    published_store = ModelStore.open(spark, output)
    return model_checksums(published_store.settings, published_store.weights)


def score_sinusoidal(
    spark: SparkSession, data_dir: str, precision: str = "float64"
) -> DataFrame:
    """Score every archived five-hour window with the sinusoidal positional encoding model."""
    return _explode_forecast_steps(
        _score_archive(spark, data_dir, "baseline_5hr", None, precision, "window_id")
    )


def score_rotary(
    spark: SparkSession, data_dir: str, precision: str = "float64"
) -> DataFrame:
    """Score every archived five-hour window with the rotary position embedding (RoPE) model."""
    return _explode_forecast_steps(
        _score_archive(spark, data_dir, "rope_5hr", None, precision, "window_id")
    )


def score_full_size_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: str = "float64",
) -> DataFrame:
    """Score the five-hour test set with the 3.1M-parameter model and write the forecasts as JSON."""
    output = resolve_output_dir(spark, output)
    write_forecasts(
        _score_archive(
            spark, data_dir, "baseline_5hr_full", "test", precision, "window_id", "y"
        ),
        output,
    )
    return _explode_forecast_steps(read_forecasts(spark, output), "actual_cgm")


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each released model's MAE, RMSE and percentage error on the test windows of its context length."""
    return evaluate_models(*_load_test_windows_and_scorer(spark, data_dir))


def inference_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each released model's inference latency on its test windows, in milliseconds per forecast."""
    return time_inference(*_load_test_windows_and_scorer(spark, data_dir))


def backtest_device_log(
    spark: SparkSession, data_dir: str, model_id: str = "rope_iob_pca_5hr"
) -> DataFrame:
    """Backtest a stored model on all windows of the pump log and return error metrics per patient."""
    model = ModelStore.from_tables(spark, data_dir).load(model_id)
    return backtest(cut_windows(read_log(spark, data_dir), model.spec.shape), model)


def replay_event_warnings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_id: str = DEFAULT_MODEL,
    low: float = LOW_GLUCOSE,
    high: float = HIGH_GLUCOSE,
) -> DataFrame:
    """Backtest next-hour low and high glucose alerts at every reading, counting events, alerts and true positives."""
    model = ModelStore.from_tables(spark, data_dir).load(model_id)
    return backtest_alerts(
        read_log(spark, data_dir), model, resolve_output_dir(spark, output), low, high
    )


def _score_archive(
    spark: SparkSession,
    data_dir: str,
    model_id: str,
    split: str | None,
    precision: str,
    *passthrough_columns: str,
) -> DataFrame:
    model = ModelStore.from_tables(spark, data_dir).load(model_id)
    windows = select_windows(
        read_table(spark, data_dir, "window_archive"),
        split,
        model.spec.shape.context_len,
    )
    windows = windows.select("x", *passthrough_columns)
    scorer_will_repartition = (
        model.spec.architecture.n_parameters >= LARGE_MODEL_PARAMETERS
    )
    return score_windows(
        windows if scorer_will_repartition else repartition_if_needed(windows),
        model,
        precision,
    )


def _explode_forecast_steps(forecasts: DataFrame, *extra_columns: str) -> DataFrame:
    return explode_forecast_steps(forecasts).select(
        "window_id", "steps_ahead", "predicted_cgm", *extra_columns
    )


def _load_test_windows_and_scorer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scorer]:
    windows = select_windows(read_table(spark, data_dir, "window_archive"), "test")
    return windows, Scorer(
        spark, ModelStore.from_tables(spark, data_dir).released().load_groups()
    )
