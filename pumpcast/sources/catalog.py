"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "device_log": """recid bigint, ptid bigint, devicedttm string, cgmval double, basaldelivprev double,
        mealbolus double, bolusdelivprev double, pump_serial string, remark string, received_at timestamp_ntz""",
    "export_lines": "file_id bigint, line_no int, line_text string",
    "window_archive": """window_id bigint, context_len int, split_name string, ptid bigint, first_ts timestamp_ntz,
        last_ts timestamp_ntz, x array<array<double>>, y array<double>""",
    "context_files": "file_path string, npy_bytes binary, modified_at timestamp_ntz",
    "forecast_requests": """request_id bigint, received_at timestamp_ntz, endpoint string, file_path string,
        upload_bytes binary, model_id string""",
    "stored_models": """model_id string, variant_name string, context_len int, is_released boolean,
        position_kind string, uses_iob boolean, d_model int, n_heads int, n_layers int, d_ff int,
        x_mean array<double>, x_scale array<double>, y_mean double, y_scale double, pca_center array<double>,
        pca_loadings array<array<double>>""",
    "model_weights": "model_id string, tensor_name string, dims array<int>, cells array<float>",
    "training_runs": "run_id bigint, sweep_id bigint, variant_name string, context_len int, started_at timestamp_ntz",
    "epoch_log": """run_id bigint, epoch_no int, train_mae double, val_mae double, epoch_seconds double,
        logged_at timestamp_ntz""",
    "batch_losses": "run_id bigint, epoch_no int, phase string, batch_no int, batch_size int, loss double",
    "forecast_log": """forecast_id bigint, run_id bigint, window_id bigint, scored_at timestamp_ntz,
        predicted_cgm array<float>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_log")


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. Use before expensive per-row work.

    A scan that already has enough partitions is returned unchanged, so large tables are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
