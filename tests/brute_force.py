"""Naive per-window reference implementations of the model jobs. They share no code with the library."""

from __future__ import annotations

import io
import math
from functools import cache

import numpy as np
import pyarrow.parquet as pq


@cache
def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_archived_windows(
    data_dir: str, context_len: int, split: str | None = None
) -> list[dict]:
    windows = read_rows(data_dir, "window_archive")
    return [
        row
        for row in windows
        if row["context_len"] == context_len and split in (None, row["split_name"])
    ]


@cache
def released_models(data_dir: str) -> dict[str, dict]:
    models = {
        row["model_id"]: dict(row)
        for row in read_rows(data_dir, "stored_models")
        if row["is_released"]
    }
    for row in read_rows(data_dir, "model_weights"):
        if row["model_id"] in models:
            models[row["model_id"]][row["tensor_name"]] = np.reshape(
                row["cells"], row["dims"]
            )
    return models


def with_iob(x) -> np.ndarray:
    iob = [
        sum((x[t - j][2] + x[t - j][3]) * (1 - j / 48) for j in range(min(t, 47) + 1))
        for t in range(len(x))
    ]
    return np.column_stack([x, iob])


def forecast(model: dict, x) -> list[float]:
    """Return the model's 12-step forecast in mg/dL for one raw context."""
    steps = (
        (with_iob(x) if model["uses_iob"] else np.array(x, float)) - model["x_mean"]
    ) / model["x_scale"]
    if model["pca_loadings"] is not None:
        steps = np.column_stack(
            [
                np.dot(steps - model["pca_center"], component)
                for component in model["pca_loadings"]
            ]
        )
    return (encode(model, steps)[-12:] * model["y_scale"] + model["y_mean"]).tolist()


def encode(model: dict, steps: np.ndarray) -> np.ndarray:
    """Run the transformer forward pass and return one output per time step."""
    d_model = model["d_model"]
    head_dim = model["d_model"] // model["n_heads"]

    def linear(name, v):
        return v @ model[f"{name}.weight"].T + model[f"{name}.bias"]

    def layer_norm(name, v):
        normalized = (v - v.mean(axis=1, keepdims=True)) / np.sqrt(
            v.var(axis=1, keepdims=True) + 1e-5
        )
        return normalized * model[f"{name}.weight"] + model[f"{name}.bias"]

    h = linear("embed", steps) * math.sqrt(d_model)
    if model["position_kind"] == "sinusoidal":
        for i in range(d_model):
            h[:, i] += (np.cos if i % 2 else np.sin)(
                np.arange(len(h)) / 10000 ** (2 * (i // 2) / d_model)
            )
    for layer in range(model["n_layers"]):
        qkv, heads = linear(f"layers.{layer}.qkv", h), []
        for start in range(0, d_model, head_dim):
            q, k, v = (
                qkv[:, part * d_model + start : part * d_model + start + head_dim]
                for part in range(3)
            )
            if model["position_kind"] == "rotary":
                q, k = _rotate(q), _rotate(k)
            scores = q @ k.T / math.sqrt(head_dim)
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            heads.append(exp_scores / exp_scores.sum(axis=1, keepdims=True) @ v)
        h = layer_norm(
            f"layers.{layer}.norm1", h + linear(f"layers.{layer}.out", np.hstack(heads))
        )
        h = layer_norm(
            f"layers.{layer}.norm2",
            h
            + linear(
                f"layers.{layer}.ff2", np.maximum(linear(f"layers.{layer}.ff1", h), 0)
            ),
        )
    return linear("head", h)[:, 0]


def _rotate(values: np.ndarray) -> np.ndarray:
    rotated = values.copy()
    for i in range(values.shape[1] // 2):
        angle = np.arange(len(values)) / 10000 ** (2 * i / values.shape[1])
        pair = (values[:, 2 * i] + 1j * values[:, 2 * i + 1]) * np.exp(1j * angle)
        rotated[:, 2 * i], rotated[:, 2 * i + 1] = pair.real, pair.imag
    return rotated


def errors(actual, predicted) -> dict:
    if not len(actual):
        return {"mae": None, "rmse": None, "ape": None}
    abs_error = np.abs(np.subtract(actual, predicted))
    relative_error = abs_error / np.abs(np.add(actual, 1e-8))
    return {
        "mae": abs_error.mean(),
        "rmse": np.sqrt((abs_error**2).mean()),
        "ape": 100 * relative_error.mean(),
    }


def decode(content: bytes) -> np.ndarray | None:
    try:
        array = np.load(io.BytesIO(content))
    except (ValueError, EOFError):
        return None
    is_numeric = np.issubdtype(array.dtype, np.integer) or np.issubdtype(
        array.dtype, np.floating
    )
    return array.astype(float) if is_numeric else None


def context_error(content: bytes | None, context_len: int) -> str | None:
    if content is None:
        return "not_found"
    matrix = decode(content)
    if matrix is None:
        return "unreadable"
    if matrix.shape != (context_len, 4):
        return "bad_shape"
    return None if np.isfinite(matrix).all() else "not_finite"


def expected_responses(data_dir: str, model_id: str | None = None) -> list[dict]:
    """Return the expected response to each distinct request, using ``model_id`` if given, else the requested model."""
    files = {
        row["file_path"]: row["npy_bytes"]
        for row in read_rows(data_dir, "context_files")
    }
    responses = {}
    for request in read_rows(data_dir, "forecast_requests"):
        resolved_model_id = model_id or (
            "baseline_5hr" if request["model_id"] is None else request["model_id"]
        )
        model = released_models(data_dir).get(resolved_model_id)
        path = request["file_path"] or "one_sequence.npy"
        if request["endpoint"] == "path":
            content = files.get(path)
        else:
            content = (
                files.get("one_sequence.npy")
                if request["upload_bytes"] is None
                else request["upload_bytes"]
            )
        error = (
            context_error(content, model["context_len"]) if model else "unknown_model"
        )
        responses[request["request_id"]] = request | {
            "model_id": resolved_model_id,
            "resolved_path": path,
            "used_default": request["upload_bytes"] is None,
            "error": error,
            "context": None if error else decode(content),
            "predicted_cgm": None if error else forecast(model, decode(content)),
        }
    return list(responses.values())


def scaled_steps(
    data_dir: str, context_len: int, uses_iob: bool
) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Return the standardized steps keyed by window ID, and the stacked standardized training steps."""
    raw = {
        row["window_id"]: (with_iob if uses_iob else np.array)(row["x"])
        for row in read_archived_windows(data_dir, context_len)
    }
    train = np.vstack(
        [
            raw[row["window_id"]]
            for row in read_archived_windows(data_dir, context_len, "train")
        ]
    )
    mean = train.mean(axis=0)
    scale = np.where(np.ptp(train, axis=0) == 0, 1, train.std(axis=0))
    return {window_id: (steps - mean) / scale for window_id, steps in raw.items()}, (
        train - mean
    ) / scale


def principal_components(observations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, components = np.linalg.svd(
        observations - observations.mean(axis=0), full_matrices=False
    )
    sign_corrected = [
        component if max(component, key=abs) > 0 else -component
        for component in components
    ]
    return singular_values**2 / (len(observations) - 1), np.array(sign_corrected)
