import numpy as np
import pytest

from pumpcast.model.network import Network
from pumpcast.model.settings import VARIANTS
from pumpcast.model.sliding import SlidingForecaster
from tests import brute_force
from tests.builders import random_model, random_steps

STARTS = np.r_[0:140, 150, 160:171]


def assert_matches_reference_forecasts(model, steps):
    model_dict = model.spec.to_row() | model.spec.architecture.unpack(model.weights)
    expected = [
        brute_force.forecast(model_dict, steps[start : start + 30].tolist())
        for start in STARTS
    ]
    np.testing.assert_allclose(
        SlidingForecaster(model).forecast(steps, STARTS), expected, atol=5e-3
    )


@pytest.fixture
def steps():
    return random_steps(np.random.default_rng(0), 200)


@pytest.mark.parametrize("variant_name", VARIANTS)
def test_variant_matches_reference_implementation(variant_name, steps):
    assert_matches_reference_forecasts(random_model(variant_name=variant_name), steps)


@pytest.mark.parametrize("sizes", [(8, 2, 1, 5), (8, 2, 2, 12), (9, 3, 3, 4)])
def test_overlapping_contexts_are_not_encoded_individually(sizes, steps, monkeypatch):
    monkeypatch.delattr(Network, "forecast")
    assert_matches_reference_forecasts(random_model(sizes=sizes), steps)


def test_corrupt_reading_does_not_affect_adjacent_contexts(steps):
    # Inject corrupt doses: an outlier that makes the shared factors underflow, and a NaN.
    steps[50, 2], steps[195, 3] = 300, np.nan
    assert_matches_reference_forecasts(random_model(), steps)


def test_no_contexts_returns_empty_forecast(steps):
    assert SlidingForecaster(random_model()).forecast(steps[:5], STARTS[:0]).shape == (
        0,
        12,
    )
