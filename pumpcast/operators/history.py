"""Loss curves of training runs. Log rows are deduplicated before aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.columns import is_finite
from pumpcast.operators.evaluation import STUDY_CELL, join_runs

EPOCH_KEY = ("run_id", "epoch_no")
HISTORY_COLUMNS = (*EPOCH_KEY, "train_mae", "val_mae", "epoch_seconds")


def deduplicate_epochs(epoch_log: DataFrame) -> DataFrame:
    return epoch_log.select(*HISTORY_COLUMNS).dropDuplicates(EPOCH_KEY)


def epoch_loss(batch_losses: DataFrame) -> DataFrame:
    """Compute each phase's window count and mean loss, weighted by batch size, per run and epoch."""

    def sum_for_phase(phase: str, value: Column) -> Column:
        return F.sum(F.when(F.col("phase") == phase, value))

    batches = batch_losses.dropDuplicates([*EPOCH_KEY, "phase", "batch_no"])
    counts = {
        phase: sum_for_phase(phase, F.col("batch_size")) for phase in ("train", "val")
    }
    return batches.groupBy(*EPOCH_KEY).agg(
        *(F.coalesce(n, F.lit(0)).alias(f"n_{phase}") for phase, n in counts.items()),
        *(
            (sum_for_phase(phase, F.col("loss") * F.col("batch_size")) / n).alias(
                f"{phase}_mae"
            )
            for phase, n in counts.items()
        ),
    )


def mean_epoch_time() -> Column:
    """Return an aggregate expression for the mean epoch duration, ignoring nulls."""
    return F.avg("epoch_seconds")


def summarise_runs(history: DataFrame) -> DataFrame:
    """Return each run's epoch count, final epoch losses and mean epoch duration."""
    return history.groupBy("run_id").agg(
        F.count("*").alias("n_epochs"),
        F.max("epoch_no").alias("last_epoch"),
        F.max_by("train_mae", "epoch_no").alias("last_train_mae"),
        F.max_by("val_mae", "epoch_no").alias("last_val_mae"),
        mean_epoch_time().alias("mean_epoch_seconds"),
    )


def epoch_times(epoch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute mean ``epoch_seconds`` per variant and context length across all runs."""
    epochs = join_runs(deduplicate_epochs(epoch_log), runs, ["epoch_no"], epoch_log)
    return epochs.groupBy(*STUDY_CELL).agg(mean_epoch_time().alias("epoch_seconds"))


def mean_loss_curves(epoch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate losses per variant, context length and epoch, using rows with finite train and validation loss."""
    valid_epochs = deduplicate_epochs(
        epoch_log.filter(is_finite("train_mae") & is_finite("val_mae"))
    )
    epochs = join_runs(valid_epochs, runs, ["epoch_no"], epoch_log)
    return epochs.groupBy(*STUDY_CELL, "epoch_no").agg(
        F.count("*").alias("n_runs"),
        F.avg("train_mae").alias("mean_train_mae"),
        F.avg("val_mae").alias("mean_val_mae"),
        F.min("val_mae").alias("min_val_mae"),
        F.max("val_mae").alias("max_val_mae"),
    )
