import math
from dataclasses import asdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pumpcast.domain import InsulinAction
from pumpcast.model.architecture import POSITION_KINDS, Architecture
from pumpcast.model.network import Network, RotaryEmbedding, sinusoidal_table
from pumpcast.model.settings import VARIANTS, TrainingSettings
from tests import brute_force


def noisy_weights(architecture):
    return architecture.random_weights(1) + np.random.default_rng(2).normal(
        0, 0.1, architecture.n_parameters
    )


def test_full_size_parameter_counts():
    counts = {
        name: TrainingSettings().architecture(variant).n_parameters
        for name, variant in VARIANTS.items()
    }
    assert counts == {
        "baseline": 3160577,
        "iob": 3160833,
        "pca": 3160065,
        "rope": 3160577,
        "rope_iob_pca": 3160321,
    }


def test_head_count_must_divide_model_dimension():
    with pytest.raises(ValueError, match="do not divide"):
        Architecture(4, "rotary", 16, 3, 1, 8)


def test_positional_encodings_at_second_step():
    assert sinusoidal_table(4, 2)[:, 0, 1] == pytest.approx(
        [0.841471, 0.540302, 0.010000, 0.999950], abs=1e-6
    )
    x = np.tile(np.array([1.0, 0, 1, 0])[:, None, None], (1, 1, 2))
    assert RotaryEmbedding(4, 4, 2, float)(x)[:, 0, 1] == pytest.approx(
        [0.540302, 0.841471, 0.999950, 0.010000], abs=1e-6
    )


@pytest.mark.parametrize("kind", POSITION_KINDS)
@pytest.mark.parametrize("sizes", [(8, 2, 1, 5), (9, 3, 3, 4), (4, 4, 2, 1)])
def test_forecast_matches_reference_implementation(kind, sizes):
    architecture = Architecture(3, kind, *sizes)
    weights = noisy_weights(architecture)
    inputs = np.random.default_rng(3).normal(size=(5, 7, 3))
    inputs[0] *= 1e4
    network = Network(architecture, weights, n_steps=7, horizon=4)
    network.chunk_size = 2
    model = asdict(architecture) | architecture.unpack(weights)
    np.testing.assert_allclose(
        network.forecast(inputs),
        [brute_force.encode(model, x)[-4:] for x in inputs],
        atol=1e-9,
    )


@pytest.mark.parametrize("kind", POSITION_KINDS)
@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradient_matches_finite_differences(kind, dropout):
    architecture = Architecture(3, kind, 6, 2, 2, 5)
    rng = np.random.default_rng(4)
    weights = noisy_weights(architecture)
    inputs = rng.normal(size=(3, 5, 3))
    targets = rng.normal(size=(3, 2))

    def evaluate(params):
        network = Network(architecture, params, 5, 2, dropout, seed=9)
        network.chunk_size = 2
        return network.loss_and_gradient(inputs, targets)

    steps = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (evaluate(weights + step)[0] - evaluate(weights - step)[0]) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(evaluate(weights)[1], numerical_gradient, atol=1e-7)


@pytest.mark.parametrize("kind", POSITION_KINDS)
def test_state_does_not_leak_between_batches(kind):
    architecture = Architecture(3, kind, 6, 2, 2, 5)
    rng = np.random.default_rng(5)
    weights = noisy_weights(architecture)
    reused = Network(architecture, weights, 5, 2)
    for n_windows in (3, 3, 1, 3):
        inputs = rng.normal(size=(n_windows, 5, 3))
        targets = rng.normal(size=(n_windows, 2))
        fresh = Network(architecture, weights.copy(), 5, 2)
        np.testing.assert_equal(
            reused.loss_and_gradient(inputs, targets),
            fresh.loss_and_gradient(inputs, targets),
        )
        np.testing.assert_array_equal(reused.forecast(inputs), fresh.forecast(inputs))
        weights += rng.normal(0, 0.1, len(weights))


@pytest.mark.parametrize("kind", POSITION_KINDS)
def test_saturated_attention_passes_no_subnormals_to_linear_layers(kind, monkeypatch):
    architecture = Architecture(3, kind, 16, 2, 1, 32)
    rng = np.random.default_rng(6)
    matmul = np.matmul
    weights = noisy_weights(architecture).astype(np.float32)
    inputs = rng.normal(size=(16, 30, 3)) * np.geomspace(1, 40, 16)[:, None, None]
    targets = rng.normal(size=(16, 12))

    def train_step():
        counts = []

        def counting_matmul(left, right, out):
            if out.ndim == 2:
                counts.extend(
                    np.count_nonzero(x[np.abs(x) < np.finfo(x.dtype).smallest_normal])
                    for x in (left, right)
                )
            return matmul(left, right, out)

        monkeypatch.setattr(np, "matmul", counting_matmul)
        return Network(architecture, weights, 30, 12, dropout=0.2).loss_and_gradient(
            inputs, targets
        ), sum(counts)

    result, n_subnormal = train_step()
    assert n_subnormal == 0
    monkeypatch.setattr("pumpcast.model.network._Pass._flush", lambda self, x: x)
    unflushed_result, n_subnormal = train_step()
    assert n_subnormal > 0
    np.testing.assert_equal(result, unflushed_result)


def test_dropout_is_deterministic_per_seed():
    architecture = Architecture(3, "sinusoidal", 6, 2, 1, 5)
    inputs = np.ones((2, 5, 3))
    weights = noisy_weights(architecture)
    first, repeated, other = (
        Network(architecture, weights, 5, 2, 0.2, seed).forecast(inputs)
        for seed in (1, 1, 2)
    )
    assert (first == repeated).all() and (first != other).all()


@given(
    st.lists(st.lists(st.floats(-5, 30), max_size=12), max_size=5),
    st.integers(1, 40),
    st.integers(1, 10),
)
def test_insulin_on_board_does_not_leak_between_series(series, action, interval):
    expected = [
        sum(
            dose * max(0, 1 - (t - i) * interval / action)
            for i, dose in enumerate(doses[: t + 1])
        )
        for doses in series
        for t in range(len(doses))
    ]
    lengths = np.array([len(doses) for doses in series], int)
    on_board = InsulinAction(action, interval).on_board(
        np.concatenate([[], *series]), lengths
    )
    np.testing.assert_allclose(on_board, expected, atol=1e-9)
