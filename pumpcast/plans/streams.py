"""Queries that replay a stored table through a streaming job and return the job's output.

Reruns with the same ``output`` are incremental: only rows added since the previous run are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.cluster import resolve_output_dir
from pumpcast.domain import WindowShape
from pumpcast.operators.scoring import Scorer
from pumpcast.operators.serving import DEFAULT_MODEL
from pumpcast.sources.catalog import read_table, table_path
from pumpcast.sources.models import ModelStore
from pumpcast.streaming.base import StreamJob
from pumpcast.streaming.monitoring import ErrorMonitor
from pumpcast.streaming.patients import CurrentInsulin, LiveForecasts
from pumpcast.streaming.readings import CleanReadings, LiveWindows
from pumpcast.streaming.replay import replay, replay_export
from pumpcast.streaming.serving import FolderForecasts, RequestForecasts

BASELINE_MODELS = ("baseline_2_5hr", "baseline_5hr", "baseline_10hr")


def stream_clean_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse, validate and clean export lines as their files land."""
    job = CleanReadings(spark, resolve_output_dir(spark, output))
    return job.catch_up(
        replay_export(
            read_table(spark, data_dir, "export_lines"), f"{job.output}/landing"
        )
    )


def stream_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shape: WindowShape = WindowShape(30),
) -> DataFrame:
    """Build 2.5-hour windows from the pump feed, updating them when late readings arrive."""
    return _run_on_pump_feed(
        LiveWindows(spark, resolve_output_dir(spark, output), shape), data_dir
    )


def stream_current_iob(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each patient's latest glucose and insulin on board from the pump feed."""
    return _run_on_pump_feed(
        CurrentInsulin(spark, resolve_output_dir(spark, output)), data_dir
    )


def stream_live_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_id: str = "iob_5hr",
) -> DataFrame:
    """Update each patient's next-hour forecast from the pump feed."""
    model = ModelStore.from_tables(spark, data_dir).load(model_id)
    return _run_on_pump_feed(
        LiveForecasts(spark, resolve_output_dir(spark, output), model), data_dir
    )


def stream_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_id: str = DEFAULT_MODEL,
    models: str | None = None,
) -> DataFrame:
    """Serve each incoming path or upload request exactly once, using a single released model."""
    scorer = Scorer(
        spark, ModelStore.for_serving(spark, data_dir, models).load_groups([model_id])
    )
    job = RequestForecasts(
        spark,
        resolve_output_dir(spark, output),
        read_table(spark, data_dir, "context_files"),
        scorer,
    )
    requests = _replay_table(job, data_dir, "forecast_requests")
    responses = job.catch_up(requests.withColumn("model_id", F.lit(model_id)))
    return responses.select("request_id", "endpoint", "error", "predicted_cgm")


def stream_context_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming context file with the baseline model that matches its context length."""
    scorer = Scorer(
        spark, ModelStore.from_tables(spark, data_dir).load_groups(BASELINE_MODELS)
    )
    job = FolderForecasts(spark, resolve_output_dir(spark, output), scorer)
    return job.catch_up(_replay_table(job, data_dir, "context_files"))


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the daily forecast error of each variant as scored forecasts come in."""
    windows = read_table(spark, data_dir, "window_archive")
    runs = read_table(spark, data_dir, "training_runs")
    job = ErrorMonitor(spark, resolve_output_dir(spark, output), windows, runs)
    return job.catch_up(_replay_table(job, data_dir, "forecast_log"))


def _run_on_pump_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        _replay_table(
            job, data_dir, "device_log", "pump_serial", "remark", "received_at"
        )
    )


def _replay_table(
    job: StreamJob, data_dir: str, table_name: str, *drop_columns: str
) -> DataFrame:
    source_df = read_table(job.spark, data_dir, table_name).drop(*drop_columns)
    return replay(source_df, table_path(data_dir, table_name), f"{job.output}/landing")
