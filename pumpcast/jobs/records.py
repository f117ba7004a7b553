"""Incrementally loaded tables of forecasts and loss curves across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.operators.evaluation import (
    FORECAST_KEY,
    FORECAST_RECENCY_COLUMNS,
    is_valid_forecast,
    get_latest_forecasts,
)
from pumpcast.operators.history import (
    EPOCH_KEY,
    HISTORY_COLUMNS,
    deduplicate_epochs,
    epoch_loss,
)
from pumpcast.sources.tables import KeyedTable, RevisedTable


class CurrentForecasts:
    """Stores the latest valid forecast per run and window, regardless of load order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.current = KeyedTable(
            spark, f"{path}/current", FORECAST_KEY, newest_by=FORECAST_RECENCY_COLUMNS
        )
        self.quarantine = RevisedTable(spark, f"{path}/quarantine")

    def merge(self, forecasts: DataFrame, load_id: str) -> None:
        """Upsert valid forecasts and quarantine invalid ones. Replaying a load is a no-op."""
        self.quarantine.append(forecasts.filter(~is_valid_forecast()), load_id)
        self.current.upsert(get_latest_forecasts(forecasts), load_id)


class RunHistory:
    """Stores train loss, val loss and duration in seconds per run and epoch. Later merges overwrite the entire row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.entries = KeyedTable(spark, path, EPOCH_KEY)

    def merge_batch_losses(
        self, batch_losses: DataFrame, load_id: str | None = None
    ) -> None:
        """Upsert mini-batch losses aggregated by epoch. These runs were not timed, so ``epoch_seconds`` is null."""
        epochs = epoch_loss(batch_losses).withColumn(
            "epoch_seconds", F.lit(None).cast("double")
        )
        self.entries.upsert(epochs.select(*HISTORY_COLUMNS), load_id)

    def merge_epoch_log(self, epoch_log: DataFrame, load_id: str | None = None) -> None:
        self.entries.upsert(deduplicate_epochs(epoch_log), load_id)
