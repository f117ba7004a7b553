import math

import numpy as np
import pytest

from pumpcast.operators import schedules
from pumpcast.operators.schedules import replay_plateaus, select_best_epoch
from pumpcast.plans import history, history_sql
from tests.builders import table
from tests.compare import assert_same_rows, get_physical_plan, rows, run_sql
from tests.odd_tables import write_tables


def epochs(run_id, losses):
    return [
        {"run_id": run_id, "epoch_no": n, "val_mae": loss}
        for n, loss in enumerate(losses, 1)
    ]


def test_best_epoch_and_plateau_schedule_match_worked_example(spark):
    log_df = table(
        spark,
        "epoch_log",
        epochs(1, [1, 0.8, 0.7, 0.7, 0.75, 0.72, 0.71, 0.9, 0.8, 0.7, 0.1]) * 2,
    )
    assert rows(select_best_epoch(log_df)) == [(1, 3, 0.7, 10, 1)]
    assert rows(select_best_epoch(log_df, patience=8)) == [(1, 11, 0.1, None, 0)]
    _, _, learning_rates, lr_reduced = zip(*rows(replay_plateaus(log_df)))
    assert learning_rates == pytest.approx([1e-4] * 7 + [1e-5] * 4)
    assert lr_reduced == tuple(n == 7 for n in range(1, 12))


def test_chunked_long_runs_match_reference_sql(
    spark, tmp_path, small_tasks, monkeypatch
):
    monkeypatch.setattr("pumpcast.operators.schedules.CHUNK_EPOCHS", 5)
    rng = np.random.default_rng(0)
    drifting_losses = 1 + rng.normal(-5e-5, 6e-5, 310).cumsum()
    drifting_losses[rng.integers(310, size=15)] = math.nan
    epoch_rows = (
        epochs(1, drifting_losses)
        + epochs(2, drifting_losses - 3)
        + epochs(3, [1.0] * 9)
    )
    data_dir = write_tables(tmp_path, {"epoch_log": epoch_rows})

    schedule_df = history.plateau_schedule(spark, data_dir)
    assert "Union" in get_physical_plan(schedule_df)
    assert_same_rows(
        schedule_df, run_sql(history_sql.PLATEAU_SCHEDULE, data_dir), tolerance=1e-15
    )
    assert_same_rows(
        history.select_best_epoch(spark, data_dir),
        run_sql(history_sql.SELECT_BEST_EPOCH, data_dir),
    )


def test_losses_above_minimum_of_earlier_chunks_are_pruned(
    spark, tmp_path, small_tasks, monkeypatch
):
    n_collected = spark.sparkContext.accumulator(0)
    original_skim = schedules._skim

    def counting_skim(rule, batches):
        batches = list(batches)
        n_collected.add(sum(len(batch["lows"].flatten()) for batch in batches))
        return original_skim(rule, batches)

    monkeypatch.setattr(schedules, "CHUNK_EPOCHS", 5)
    monkeypatch.setattr(schedules, "_skim", counting_skim)
    losses = [
        *[math.nan] * 7,
        -math.inf,
        1.0,
        *[None] * 10,
        *np.linspace(3, 2, 310),
        1.0,
        0.5,
    ]
    data_dir = write_tables(tmp_path, {"epoch_log": epochs(1, losses)})
    expected = run_sql(history_sql.PLATEAU_SCHEDULE, data_dir)
    assert_same_rows(
        history.plateau_schedule(spark, data_dir), expected, tolerance=1e-15
    )
    assert n_collected.value == 2
