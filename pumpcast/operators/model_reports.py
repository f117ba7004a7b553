"""Accuracy and inference speed reports for stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.arrays import last_glucose
from pumpcast.functions.metrics import persistence_mae
from pumpcast.model.forecaster import Forecaster
from pumpcast.operators.evaluation import compute_error_metrics, add_error_metrics
from pumpcast.operators.joins import broadcast_by_row_count
from pumpcast.operators.scoring import Scorer, score_windows
from pumpcast.sources.literals import create_dataframe

_MODEL_COLUMNS = ("model_id", "variant_name", "context_len")


def evaluate_models(windows: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each model's error metrics, including MAE in scaled units, over all windows of its context length."""
    models, forecasts = _score_all_models(
        windows.select("context_len", "x", "y"), scorer
    )
    return add_error_metrics(models, forecasts, "model_id").select(
        *_MODEL_COLUMNS,
        "n_windows",
        (F.col("mae") / F.col("y_scale")).alias("scaled_loss"),
        "mae",
        "rmse",
        "ape",
    )


def time_inference(windows: DataFrame, scorer: Scorer) -> DataFrame:
    """Report each model's single-core time per forecast during batch scoring, measured inside the tasks."""
    models, forecasts = _score_all_models(windows.select("context_len", "x"), scorer)
    timings = forecasts.groupBy("model_id").agg(
        F.count("*").alias("n_windows"), F.avg("seconds").alias("seconds")
    )
    return (
        models.join(timings, "model_id", "left")
        .fillna(0, ["n_windows"])
        .select(
            *_MODEL_COLUMNS,
            "n_parameters",
            "n_windows",
            (1000 * F.col("seconds")).alias("ms_per_forecast"),
            F.try_divide(F.lit(1.0), "seconds").alias("forecasts_per_core_second"),
        )
    )


def backtest(windows: DataFrame, model: Forecaster) -> DataFrame:
    """Compute the model's error metrics and the persistence baseline MAE per patient."""
    forecasts = score_windows(
        windows.select("ptid", "x", "y", last_glucose("x").alias("last_glucose")), model
    )
    return compute_error_metrics(forecasts, ["ptid"], persistence_mae())


def _score_all_models(
    windows: DataFrame, scorer: Scorer
) -> tuple[DataFrame, DataFrame]:
    """Return model metadata and each model's forecasts for all windows of its context length, using a single scan."""
    rows = [
        spec.to_row() | {"n_parameters": spec.architecture.n_parameters}
        for spec in scorer.specs.values()
    ]
    schema = "model_id string, variant_name string, context_len int, n_parameters bigint, y_scale double"
    models = create_dataframe(windows.sparkSession, rows, schema)
    model_lookup = broadcast_by_row_count(
        models.select("model_id", "context_len"), len(rows)
    )
    model_windows = scorer.balance(windows).join(model_lookup, "context_len")
    return models, scorer.score(model_windows.drop("context_len"), timed=True)
