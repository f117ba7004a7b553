"""Builders for small test inputs. All patients, readings and models are synthetic."""

from __future__ import annotations

import io
from datetime import datetime, timedelta

import numpy as np

from pumpcast.domain import WindowShape
from pumpcast.model.architecture import Architecture
from pumpcast.model.forecaster import Forecaster, ModelSpec
from pumpcast.model.settings import VARIANTS
from pumpcast.model.transforms import Transforms
from pumpcast.sources.catalog import SCHEMAS
from pumpcast.sources.literals import create_dataframe

MIDNIGHT = datetime(2024, 1, 5)


def table(spark, table_name, rows):
    """Create a DataFrame with a catalog table's schema. Missing fields default to null."""
    return create_dataframe(spark, rows, SCHEMAS[table_name])


def format_device_time(ts: datetime) -> str:
    am_pm = "AM" if ts.hour < 12 else "PM"
    return f"{ts.month}/{ts.day}/{ts.year:04} {ts.hour % 12 or 12}:{ts:%M:%S} {am_pm}"


def log_rows(
    glucose, ptid=7, start=MIDNIGHT, first_recid=1, minutes=5, **overrides
) -> list[dict]:
    """Build log rows for a single pump at a fixed interval, one per glucose value."""
    timestamps = [start + timedelta(minutes=minutes * i) for i in range(len(glucose))]
    return [
        {
            "recid": first_recid + i,
            "ptid": ptid,
            "devicedttm": format_device_time(ts),
            "cgmval": value,
            "received_at": ts,
        }
        | overrides
        for i, (ts, value) in enumerate(zip(timestamps, glucose))
    ]


def random_steps(rng, n_steps: int) -> np.ndarray:
    """Generate sparse doses and a slow glucose sine wave around a random baseline, which a model can learn to predict."""
    glucose = rng.uniform(90, 260) + 35 * np.sin(
        np.arange(n_steps) / 25 + rng.uniform(0, 7)
    )
    doses = rng.uniform(0, [0.2, 6, 1], (n_steps, 3)) * (
        rng.random((n_steps, 3)) < [0.9, 0.05, 0.3]
    )
    return np.column_stack([glucose.round(), doses.round(3)])


def window_rows(
    sizes: dict[str, int], context_len=30, horizon=12, first_id=1, seed=0
) -> list[dict]:
    rng = np.random.default_rng(seed)
    rows = []
    for i, split in enumerate(split for split, n in sizes.items() for _ in range(n)):
        steps = random_steps(rng, context_len + horizon)
        start = MIDNIGHT + timedelta(hours=5 * i)
        rows.append(
            {
                "window_id": first_id + i,
                "context_len": context_len,
                "split_name": split,
                "ptid": i % 3 or None,
            }
            | {
                "first_ts": start,
                "last_ts": start + timedelta(minutes=5 * (len(steps) - 1)),
            }
            | {"x": steps[:context_len].tolist(), "y": steps[context_len:, 0].tolist()}
        )
    return rows


def npy(array, version=None) -> bytes:
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, np.asanyarray(array), version)
    return buffer.getvalue()


def random_model(
    model_id="made_up",
    variant_name="baseline",
    context_len=30,
    sizes=(8, 2, 2, 12),
    seed=0,
) -> Forecaster:
    rng = np.random.default_rng(seed)
    variant = VARIANTS[variant_name]
    n_channels = 4 + variant.uses_iob
    pca_params = ()
    if variant.n_components:
        pca_params = (
            rng.normal(0, 0.1, n_channels).tolist(),
            rng.normal(0, 0.5, (variant.n_inputs, n_channels)).tolist(),
        )
    scaler_params = (
        [150, 0.1, 0.2, 0.1, 4][:n_channels],
        [50, 0.1, 1, 0.3, 3][:n_channels],
        155.0,
        48.0,
    )
    architecture = Architecture(variant.n_inputs, variant.position_kind, *sizes)
    transforms = Transforms(variant.uses_iob, *scaler_params, *pca_params)
    weights = architecture.random_weights(seed) + rng.normal(
        0, 0.1, architecture.n_parameters
    ).astype(np.float32)
    return Forecaster(
        ModelSpec(
            model_id, variant_name, WindowShape(context_len), architecture, transforms
        ),
        weights,
    )


def tensor_rows(model: Forecaster) -> list[dict]:
    return [
        {
            "model_id": model.spec.model_id,
            "tensor_name": name,
            "dims": tensor.shape,
            "cells": tensor.ravel().tolist(),
        }
        for name, tensor in model.spec.architecture.unpack(model.weights).items()
    ]
