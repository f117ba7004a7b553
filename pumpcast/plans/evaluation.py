"""Storage and evaluation of forecasts from past runs.

Reports use the latest valid forecast (twelve finite values) per run and window. Forecasts for unknown
runs or windows are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.cluster import resolve_output_dir
from pumpcast.functions.metrics import residual
from pumpcast.jobs.loads import apply_calendar_loads
from pumpcast.jobs.records import CurrentForecasts
from pumpcast.operators import evaluation
from pumpcast.operators.evaluation import FORECAST_KEY, STUDY_CELL
from pumpcast.operators.history import epoch_times
from pumpcast.sources.catalog import read_table
from pumpcast.sources.reports import store_report
from pumpcast.sources.tables import RevisedTable, parse_batch_id


def append_scored_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append all forecast log rows to a table in monthly batches, overwriting any month that has gained rows."""
    table = RevisedTable(spark, resolve_output_dir(spark, output))

    def append_batch(batch: DataFrame, load_id: str) -> None:
        table.append(
            batch.withColumn(
                "batch_month", F.lit(parse_batch_id(load_id)).cast("date")
            ),
            load_id,
        )

    apply_calendar_loads(
        read_table(spark, data_dir, "forecast_log"),
        "scored_at",
        table.revisions(),
        append_batch,
    )
    return table.read()


def upsert_latest_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the forecast log in quarterly batches, keeping the latest forecast per run and window."""
    log = read_table(spark, data_dir, "forecast_log")
    forecasts = CurrentForecasts(spark, resolve_output_dir(spark, output))
    apply_calendar_loads(
        log, "scored_at", forecasts.current.revisions(), forecasts.merge, "quarter"
    )
    return forecasts.current.read()


def audit_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forecasts excluded from reports because they are malformed or reference an unknown run or window."""
    return evaluation.audit_forecasts(*_read_evaluation_tables(spark, data_dir))


def align_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each forecast step to the measured glucose and write an audit report counting the excluded forecasts."""
    store_report(audit_forecast_log(spark, data_dir), resolve_output_dir(spark, output))
    return evaluation.explode_forecast_steps(
        _read_matched_forecasts(spark, data_dir)
    ).select(
        *FORECAST_KEY,
        "steps_ahead",
        "forecast_id",
        "actual_cgm",
        "predicted_cgm",
        residual().alias("residual"),
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and percentage error for each past run."""
    log, windows, runs = _read_evaluation_tables(spark, data_dir)
    forecasts = evaluation.join_ground_truth(
        evaluation.get_latest_forecasts(log), windows, log
    )
    return evaluation.add_error_metrics(
        runs.select("run_id", *STUDY_CELL), forecasts, "run_id"
    )


def errors_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's error at horizons of 5 to 60 minutes, alongside a persistence baseline."""
    return evaluation.errors_by_horizon(_read_matched_forecasts(spark, data_dir))


def errors_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors per patient and variant to show whether patients with more data get better forecasts."""
    return evaluation.errors_by_patient(
        _read_matched_forecasts(spark, data_dir),
        read_table(spark, data_dir, "window_archive"),
    )


def errors_by_glucose_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and bias for low, in-range and high glucose, since the impact of an error differs by range."""
    return evaluation.errors_by_glucose_range(_read_matched_forecasts(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error per variant and context length."""
    return evaluation.error_percentiles(_read_matched_forecasts(spark, data_dir))


def rank_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the variants per context length by each error metric and by epoch duration."""
    error_metrics = evaluation.compute_error_metrics(
        _read_matched_forecasts(spark, data_dir), STUDY_CELL
    )
    epoch_durations = epoch_times(
        read_table(spark, data_dir, "epoch_log"),
        read_table(spark, data_dir, "training_runs"),
    )
    metrics = error_metrics.join(epoch_durations, list(STUDY_CELL), "full")
    return evaluation.rank_variants(metrics, ["mae", "rmse", "ape", "epoch_seconds"])


def compare_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant with the baseline Transformer on the same windows of the same sweep."""
    return evaluation.compare_with_baseline(_read_matched_forecasts(spark, data_dir))


def worst_forecasts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each variant's highest-error forecasts with context, actual and predicted values for plotting."""
    return evaluation.worst_forecasts(
        _read_matched_forecasts(spark, data_dir),
        read_table(spark, data_dir, "window_archive"),
        n,
    )


def _read_evaluation_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("forecast_log", "window_archive", "training_runs")
    ]


def _read_matched_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.match_forecasts(*_read_evaluation_tables(spark, data_dir))
