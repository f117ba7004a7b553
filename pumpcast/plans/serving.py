"""Batch serving of forecast requests. Responses are written as JSON, with an error reason for rejected requests.

Only released models are served. They are loaded from the standard tables, or from the ``models`` directory if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.cluster import resolve_output_dir
from pumpcast.operators.cleaning import to_readings
from pumpcast.operators.recent import latest_contexts, recent_readings
from pumpcast.operators.scoring import Scorer, predict, score_windows, validate_contexts
from pumpcast.operators.serving import (
    DEFAULT_MODEL,
    score_file_requests,
    score_requests,
    resolve_requests,
)
from pumpcast.sources.catalog import read_log, read_table
from pumpcast.sources.contexts import decode_contexts
from pumpcast.sources.forecasts import read_forecasts, write_forecasts
from pumpcast.sources.models import ModelStore


def decode_context_files(
    spark: SparkSession, data_dir: str, context_len: int = 60
) -> DataFrame:
    """Decode the stored context files into matrices and flag those invalid for ``context_len`` (default: five hours)."""
    files = read_table(spark, data_dir, "context_files").select(
        "file_path", "npy_bytes"
    )
    return validate_contexts(decode_contexts(files), context_len)


def predict_context_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_id: str = DEFAULT_MODEL,
    models: str | None = None,
    precision: str = "float64",
) -> DataFrame:
    """Score every stored context file with a single model, whether or not a request references it."""
    files = read_table(spark, data_dir, "context_files").select(
        "file_path", "npy_bytes"
    )
    return _deliver(
        predict(
            files,
            ModelStore.for_serving(spark, data_dir, models).load(model_id),
            precision,
        ),
        output,
    )


def serve_path_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_id: str = DEFAULT_MODEL,
    models: str | None = None,
    precision: str = "float64",
) -> DataFrame:
    """Serve all requests that reference a context file by path, using a single model."""
    requests = _read_requests(spark, data_dir, "path", model_id).withColumn(
        "upload_bytes", F.lit(None).cast("binary")
    )
    responses = score_file_requests(
        resolve_requests(requests),
        *_load_files_and_scorer(spark, data_dir, models, [model_id], precision),
    )
    return _deliver(
        responses.select("request_id", "resolved_path", "error", "predicted_cgm"),
        output,
    )


def serve_upload_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_id: str = DEFAULT_MODEL,
    models: str | None = None,
    precision: str = "float64",
) -> DataFrame:
    """Serve all upload requests with a single model, falling back to the default context if the upload is missing."""
    requests = resolve_requests(_read_requests(spark, data_dir, "upload", model_id))
    responses = score_requests(
        requests,
        *_load_files_and_scorer(spark, data_dir, models, [model_id], precision),
    )
    used_default = F.isnotnull("resolved_path").alias("used_default")
    return _deliver(
        responses.select("request_id", used_default, "error", "predicted_cgm"), output
    )


def serve_requested_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    precision: str = "float64",
    default_model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Serve each request with the released model it specifies, at that model's context length."""
    requests = resolve_requests(
        read_table(spark, data_dir, "forecast_requests"), default_model=default_model
    )
    responses = score_requests(
        requests, *_load_files_and_scorer(spark, data_dir, models, None, precision)
    )
    return _deliver(
        responses.select("request_id", "model_id", "error", "predicted_cgm"), output
    )


def forecast_latest_context(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_id: str = DEFAULT_MODEL,
    models: str | None = None,
) -> DataFrame:
    """Forecast every patient's next hour from their most recent readings in the pump log."""
    model = ModelStore.for_serving(spark, data_dir, models).load(model_id)
    context_len = model.spec.shape.context_len
    latest_readings = recent_readings(
        to_readings(read_log(spark, data_dir)), context_len
    )
    return _deliver(
        score_windows(
            latest_contexts(latest_readings, context_len).drop("recent"), model
        ),
        output,
    )


def _read_requests(
    spark: SparkSession, data_dir: str, endpoint: str, model_id: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "forecast_requests").filter(
        F.col("endpoint") == endpoint
    )
    return requests.withColumn("model_id", F.lit(model_id))


def _load_files_and_scorer(
    spark: SparkSession,
    data_dir: str,
    models: str | None,
    model_ids: list[str] | None,
    precision: str,
) -> tuple[DataFrame, Scorer]:
    model_groups = ModelStore.for_serving(spark, data_dir, models).load_groups(
        model_ids
    )
    return read_table(spark, data_dir, "context_files"), Scorer(
        spark, model_groups, precision
    )


def _deliver(responses: DataFrame, output: str | None) -> DataFrame:
    output = resolve_output_dir(responses.sparkSession, output)
    write_forecasts(responses, output)
    return read_forecasts(responses.sparkSession, output)
