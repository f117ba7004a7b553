"""Streaming job that tracks forecast error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pumpcast.functions.timestamps import calendar_day
from pumpcast.operators.evaluation import (
    join_runs,
    is_valid_forecast,
    compute_error_metrics,
    pool_error_metrics,
)
from pumpcast.sources.tables import StoredTable
from pumpcast.streaming.base import StreamJob, foreach_deduplicated_batch
from pumpcast.streaming.lookups import BucketedLookup

_KEY = ["scored_date", "variant_name"]


class ErrorMonitor(StreamJob):
    """Tracks daily error metrics per variant. Each valid forecast with a known run and window is counted once.

    The lookup joins run as a batch query per micro-batch, so Spark can broadcast the few new forecasts instead of
    shuffling the archive, and can split skewed partitions. Neither optimization applies within a stateful stream.
    """

    def __init__(
        self, spark: SparkSession, output: str, windows: DataFrame, runs: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self._runs = runs
        self._targets = BucketedLookup(
            windows.select("window_id", "y"), "window_id", f"{output}/targets"
        )
        self._metrics = StoredTable(spark, f"{output}/metrics")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_deduplicated_batch(
            stream.filter(is_valid_forecast()), "forecast_id", self._add
        )

    def result(self) -> DataFrame:
        return self._metrics.read().withColumnRenamed("n_windows", "n_forecasts")

    def _add(self, forecasts: DataFrame, load_id: str) -> None:
        """Merge a batch into the metrics table. It has only one row per day and variant, so it is fully overwritten."""
        matched_df = forecasts.join(
            self._targets.rows_for(forecasts, "window_id"), "window_id"
        )
        dated_df = matched_df.withColumn("scored_date", calendar_day("scored_at"))
        metrics_df = join_runs(
            compute_error_metrics(dated_df, ["scored_date", "run_id"]), self._runs
        )
        if self._metrics.exists():
            metrics_df = metrics_df.unionByName(
                self._metrics.read(), allowMissingColumns=True
            )
        self._metrics.replace(pool_error_metrics(metrics_df, _KEY), load_id=load_id)
