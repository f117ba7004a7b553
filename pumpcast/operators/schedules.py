"""Replay early stopping and learning-rate reductions over logged validation losses.

Both rules process a run in epoch order. Runs too long for one task are split into chunks of epochs, and each
chunk receives a small summary of the preceding chunks. Epochs missing from the log are not counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpcast.cluster import ship_package
from pumpcast.functions.columns import is_finite
from pumpcast.model.optimizer import STOP_PATIENCE, Plateau
from pumpcast.operators.history import EPOCH_KEY, deduplicate_epochs
from pumpcast.operators.numbering import split_by_group_size

CHUNK_EPOCHS = 16_384
_CHUNK_KEY = ["run_id", "chunk"]


def select_best_epoch(epoch_log: DataFrame, patience: int = STOP_PATIENCE) -> DataFrame:
    """Return each run's early-stopping epoch and the best epoch up to that point.

    A run stops the first time ``patience`` consecutive logged epochs fail to improve. An epoch improves if its
    validation loss is finite and strictly the lowest so far.
    """
    regular_runs, long_runs = split_by_group_size(epoch_log, ["run_id"])
    runs = _find_stop_and_best_epochs(
        _with_running_best(
            deduplicate_epochs(regular_runs.repartition("run_id")), ["run_id"]
        ),
        patience,
    )
    return (
        runs
        if long_runs is None
        else runs.unionByName(
            _find_stop_and_best_epochs(
                _merge_running_best_across_chunks(_in_chunks(long_runs)), patience
            )
        )
    )


def _find_stop_and_best_epochs(epochs: DataFrame, patience: int) -> DataFrame:
    is_stop_epoch = F.col("place") - F.coalesce("best.place", F.lit(0)) == patience
    runs = epochs.groupBy("run_id").agg(
        F.min(F.when(is_stop_epoch, F.struct("place", "epoch_no", "best"))).alias(
            "stop"
        ),
        F.min("best").alias("best_overall"),
        F.count("*").alias("n_epochs"),
    )
    best = F.when(F.isnull("stop"), F.col("best_overall")).otherwise(F.col("stop.best"))
    return runs.select(
        "run_id",
        best["epoch_no"].alias("best_epoch"),
        best["val_mae"].alias("best_val_mae"),
        F.col("stop.epoch_no").alias("stop_epoch"),
        F.coalesce(F.col("n_epochs") - F.col("stop.place"), F.lit(0)).alias(
            "n_epochs_after"
        ),
    )


def _with_running_best(epochs: DataFrame, key: list[str]) -> DataFrame:
    """Add ``place`` (row number within ``key``) and ``best`` (loss, place and number of the best epoch so far)."""
    candidate = F.when(is_finite("val_mae"), F.struct("val_mae", "place", "epoch_no"))
    numbered = epochs.withColumn("place", F.count("*").over(_cumulative_window(key)))
    return numbered.withColumn("best", F.min(candidate).over(_cumulative_window(key)))


def _merge_running_best_across_chunks(epochs: DataFrame) -> DataFrame:
    """Apply ``_with_running_best`` per chunk and merge the results into run-level values."""
    preceding_chunks = _preceding_chunks_window()
    per_chunk = _with_running_best(epochs, _CHUNK_KEY)
    shifted_best = F.col("best").withField(
        "place", F.col("best.place") + F.col("n_before")
    )
    prefix_stats = (
        per_chunk.groupBy(_CHUNK_KEY)
        .agg(F.count("*").alias("n"), F.min("best").alias("best"))
        .withColumn("n_before", F.coalesce(F.sum("n").over(preceding_chunks), F.lit(0)))
        .select(
            "run_id",
            "chunk",
            "n_before",
            F.min(shifted_best).over(preceding_chunks).alias("best_before"),
        )
    )
    return per_chunk.join(prefix_stats, _CHUNK_KEY).select(
        *EPOCH_KEY,
        (F.col("place") + F.col("n_before")).alias("place"),
        F.least(shifted_best, "best_before").alias("best"),
    )


def replay_plateaus(epoch_log: DataFrame, rule: Plateau | None = None) -> DataFrame:
    """Return the learning rate in effect for each run and logged epoch, and whether the epoch completed a plateau.

    Whether an epoch counts as an improvement depends on which earlier ones did, which no window function can
    express. The losses are instead streamed through the same rule that training uses: regular runs in one pass,
    very long runs chunk by chunk.
    """
    ship_package(epoch_log.sparkSession)
    rule = rule or Plateau()
    regular_runs, long_runs = split_by_group_size(epoch_log, ["run_id"])
    epochs = _in_chunks(regular_runs).withColumns(
        {"chunk": F.lit(0), "start": F.lit(None).cast("array<double>")}
    )
    if long_runs is not None:
        chunks = _in_chunks(long_runs)
        epochs = epochs.unionByName(
            chunks.join(_states_at_chunk_starts(chunks, rule), _CHUNK_KEY)
        )
    schema = (
        StructType([*epochs.select(*EPOCH_KEY).schema])
        .add("learning_rate", "double")
        .add("is_plateau", "boolean")
    )
    return (
        epochs.repartition(*_CHUNK_KEY)
        .sortWithinPartitions(*EPOCH_KEY)
        .mapInArrow(partial(_replay, rule), schema)
    )


def _states_at_chunk_starts(epochs: DataFrame, rule: Plateau) -> DataFrame:
    """Compute the rule's state at the ``start`` of each chunk, using only the candidate improvements."""
    chunks = _candidate_improvements(epochs)
    schema = StructType(
        [*chunks.select(_CHUNK_KEY).schema, *StructType.fromDDL("start array<double>")]
    )
    return (
        chunks.repartition("run_id")
        .sortWithinPartitions(_CHUNK_KEY)
        .mapInArrow(partial(_skim, rule), schema)
    )


def _candidate_improvements(epochs: DataFrame) -> DataFrame:
    """Return each chunk's ``n_epochs`` and ``lows``, the position and loss of each candidate improvement.

    A non-negative loss can only be an improvement if it is the running minimum of its run; other epochs only need
    to be counted. The run-level window reads one value per chunk, so candidates are pruned before the shuffle by run.
    """
    finite_loss = F.when(is_finite("val_mae"), F.struct("val_mae", "epoch_no"))
    is_candidate = (
        finite_loss == F.min(finite_loss).over(_cumulative_window(_CHUNK_KEY))
    ) | (finite_loss["val_mae"] < 0)
    flagged = epochs.withColumns(
        {
            "place": F.count("*").over(_cumulative_window(_CHUNK_KEY)),
            "may_gain": is_candidate,
        }
    )
    candidates = F.sort_array(
        F.collect_list(F.when(F.col("may_gain"), F.struct("place", "val_mae")))
    )
    chunks = flagged.groupBy(_CHUNK_KEY).agg(
        F.count("*").alias("n_epochs"), candidates.alias("lows")
    )
    prefix_stats = (
        epochs.groupBy(_CHUNK_KEY)
        .agg(F.min(finite_loss["val_mae"]).alias("lowest"))
        .select(
            *_CHUNK_KEY,
            F.min("lowest").over(_preceding_chunks_window()).alias("lowest_before"),
        )
    )
    upper_bound = F.greatest(F.coalesce("lowest_before", F.lit(math.inf)), F.lit(0.0))
    pruned = F.filter("lows", lambda candidate: candidate["val_mae"] < upper_bound)
    return chunks.join(prefix_stats, _CHUNK_KEY).select(
        *_CHUNK_KEY, "n_epochs", pruned.alias("lows")
    )


def _skim(rule: Plateau, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_run, plateau = None, rule
    for batch in batches:
        start_states = []
        for run_id, n_epochs, candidates in zip(
            batch["run_id"].to_pylist(), batch["n_epochs"].to_pylist(), batch["lows"]
        ):
            if run_id != current_run:
                current_run, plateau = run_id, replace(rule)
            start_states.append([plateau.rate, plateau.best, plateau.n_stalled])
            n_seen = 0
            for candidate in candidates.as_py():
                plateau.stall(candidate["place"] - n_seen - 1)
                plateau.observe(candidate["val_mae"])
                n_seen = candidate["place"]
            plateau.stall(n_epochs - n_seen)
        yield batch.select(_CHUNK_KEY).append_column(
            "start", pa.array(start_states, pa.list_(pa.float64()))
        )


def _replay(
    rule: Plateau, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_chunk, plateau = None, rule
    for batch in batches:
        rates, plateau_flags = [], []
        for i, (*chunk_key, loss) in enumerate(
            zip(*(batch[name].to_pylist() for name in (*_CHUNK_KEY, "val_mae")))
        ):
            if chunk_key != current_chunk:
                rate, best, n_stalled = batch["start"][i].as_py() or (
                    rule.rate,
                    rule.best,
                    rule.n_stalled,
                )
                current_chunk = chunk_key
                plateau = replace(rule, rate=rate, best=best, n_stalled=int(n_stalled))
            rates.append(plateau.rate)
            plateau_flags.append(plateau.observe(loss))
        with_rates = batch.select(EPOCH_KEY).append_column(
            "learning_rate", pa.array(rates, pa.float64())
        )
        yield with_rates.append_column(
            "is_plateau", pa.array(plateau_flags, pa.bool_())
        )


def _in_chunks(epoch_log: DataFrame) -> DataFrame:
    chunk = F.floor(F.col("epoch_no") / CHUNK_EPOCHS).alias("chunk")
    return deduplicate_epochs(epoch_log).select(*EPOCH_KEY, "val_mae", chunk)


def _cumulative_window(key: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy("epoch_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _preceding_chunks_window() -> WindowSpec:
    return (
        Window.partitionBy("run_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
