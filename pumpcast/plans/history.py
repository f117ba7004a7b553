"""Loss curve queries for past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpcast.cluster import resolve_output_dir
from pumpcast.jobs.records import RunHistory
from pumpcast.operators import history, schedules
from pumpcast.sources.catalog import read_table


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mini-batch losses into train and validation loss per epoch, weighted by batch size."""
    return history.epoch_loss(read_table(spark, data_dir, "batch_losses"))


def merge_run_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all loss curves into one table and summarise each run. The epoch log takes precedence over batch losses."""
    run_history = RunHistory(spark, resolve_output_dir(spark, output))
    run_history.merge_batch_losses(read_table(spark, data_dir, "batch_losses"))
    run_history.merge_epoch_log(read_table(spark, data_dir, "epoch_log"))
    return history.summarise_runs(run_history.entries.read())


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best epoch, and where early stopping with a patience of seven would have ended it."""
    return schedules.select_best_epoch(read_table(spark, data_dir, "epoch_log"))


def plateau_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reduce-on-plateau schedule over each run's validation losses to get the learning rate per epoch."""
    return schedules.replay_plateaus(read_table(spark, data_dir, "epoch_log"))


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and validation loss by epoch for each variant and context length, averaged over all sweeps."""
    runs = read_table(spark, data_dir, "training_runs")
    return history.mean_loss_curves(read_table(spark, data_dir, "epoch_log"), runs)
