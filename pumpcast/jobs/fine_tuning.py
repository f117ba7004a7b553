"""Fine-tune a saved model on a dataset."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from pumpcast.cluster import cached
from pumpcast.model.forecaster import Forecaster
from pumpcast.model.optimizer import AdamState
from pumpcast.operators.training import losses_and_gradient, to_examples
from pumpcast.sources.datasets import select_windows
from pumpcast.sources.literals import create_dataframe
from pumpcast.sources.models import save_model


def fine_tune(
    windows: DataFrame,
    model: Forecaster,
    path: str,
    model_id: str,
    n_updates: int = 10,
    learning_rate: float = 1e-4,
) -> DataFrame:
    """Run full-batch Adam updates on the train split, and save the result as ``model_id``.

    The model's transforms are reused and dropout is disabled, so the result is independent of row order and
    cluster size. Returns the train and val loss before the first update and after each update.
    """
    if model_id == model.spec.model_id:
        raise ValueError(f"the tuned model needs a name of its own, not {model_id!r}")
    weights, losses = fine_tune_weights(windows, model, n_updates, learning_rate)
    save_model(
        windows.sparkSession,
        Forecaster(replace(model.spec, model_id=model_id), weights),
        path,
    )
    return create_dataframe(
        windows.sparkSession, losses, "update_no int, train_mae double, val_mae double"
    )


def fine_tune_weights(
    windows: DataFrame, model: Forecaster, n_updates: int, learning_rate: float
) -> tuple[np.ndarray, list[dict]]:
    """Return the fine-tuned weights and the loss history."""
    spec = model.spec
    state = AdamState.start(model.weights.astype(np.float64))
    losses = []
    train_val_df = select_windows(windows, context_len=spec.shape.context_len).filter(
        "split_name in ('train', 'val')"
    )
    with cached(to_examples(train_val_df)) as examples:
        for update_no in range(n_updates + 1):
            train_mae, val_mae, gradient = losses_and_gradient(
                examples, Forecaster(spec, state.weights)
            )
            losses.append(
                {"update_no": update_no, "train_mae": train_mae, "val_mae": val_mae}
            )
            if update_no < n_updates:
                state.update(gradient, learning_rate)
    return state.weights, losses
