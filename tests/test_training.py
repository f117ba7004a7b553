import threading
from dataclasses import replace

import numpy as np
import pytest
from pumpcast.model.forecaster import Forecaster
from pumpcast.model.settings import COMPACT, VARIANTS
from pumpcast.plans.datasets_sql import BUILD_STUDY_DATASETS
from pumpcast.sources.catalog import read_table
from pumpcast.sources.models import ModelStore, release_model, save_model
from tests import brute_force
from tests.builders import random_model, table
from tests.compare import rows

TINY_CONFIG = replace(
    COMPACT, d_model=8, d_ff=8, batch_size=8, max_epochs=3, n_shards=3
)
BASELINE = VARIANTS["baseline"]


def reference_errors(model_dict, windows):
    forecasts = [brute_force.forecast(model_dict, window["x"]) for window in windows]
    return brute_force.errors([window["y"] for window in windows], forecasts)


def model_to_dict(model):
    return model.spec.to_row() | model.spec.architecture.unpack(model.weights)


def train_serial_epoch(spec, state, windows, batch_size, learning_rate):
    """Run one epoch of serial mini-batch training over the windows in their given order."""
    state, total_loss = state.copy(), 0.0
    network = spec.network(state.weights)
    for start in range(0, len(windows), batch_size):
        x, y = (
            np.array([window[name] for window in windows[start : start + batch_size]])
            for name in "xy"
        )
        loss, gradient = network.loss_and_gradient(
            spec.transforms.inputs(x), spec.transforms.scale_targets(y)
        )
        state.update(gradient, learning_rate)
        total_loss += loss * len(x)
    return state, total_loss


def test_corrupt_model_is_not_released(spark, tmp_path):
    model = random_model("weights")
    zero_scale_spec = replace(
        model.spec,
        model_id="scalers",
        transforms=replace(model.spec.transforms, y_scale=0.0),
    )
    for corrupt_model in (
        Forecaster(model.spec, model.weights * np.nan),
        Forecaster(zero_scale_spec, model.weights),
    ):
        save_model(spark, corrupt_model, str(tmp_path))
        with pytest.raises(ValueError, match="damaged"):
            release_model(spark, str(tmp_path), corrupt_model.spec.model_id)
    assert ModelStore.open(spark, str(tmp_path)).released().settings.count() == 0
