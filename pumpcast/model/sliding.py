"""Sliding-window inference at every reading of a series, where consecutive contexts overlap in all but one step.

With sinusoidal encoding, the first layer's input is the sum of a content embedding of the reading and a positional
encoding. An attention score therefore decomposes into four terms, one per content/position pairing, and its
exponential into four factors. These factors are computed once and reused across overlapping contexts.

Inference needs no gradients, so biases, scale factors and layer norm centring are also fused into the weights.
Activations have shape ``(features, contexts, steps)``, with a trailing constant feature of 1 for the bias terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pumpcast.model.forecaster import Forecaster
from pumpcast.model.network import NORM_EPSILON, sinusoidal_table

# Number of contexts that share one set of factors, and roughly how many attention weights fit in a core's cache.
_CHUNK_CONTEXTS = 128
_ATTENTION_CELLS = 2**16

# A softmax denominator below this threshold may have lost precision to underflow.
_MIN_SOFTMAX_SUM = 1e-28


class SlidingForecaster:
    """Computes a model's ``Network`` forecasts in float32 for many overlapping contexts of one series."""

    def __init__(self, model: Forecaster) -> None:
        self._spec = model.spec
        self._size = model.spec.architecture
        self._network = model.spec.network(model.weights.astype(np.float32))
        self._maps = _fuse_linear_layers(model)
        pos_encoding = sinusoidal_table(
            self._size.d_model, model.spec.shape.context_len
        )[:, 0]
        self._positions = np.pad(pos_encoding, [(0, 1), (0, 0)]).astype(np.float32)

    def forecast(self, steps: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return glucose forecasts ``(starts, horizon)`` for the contexts starting at these rows of raw ``steps``."""
        shape = self._spec.shape
        transforms = self._spec.transforms
        scaled = np.full((len(starts), shape.horizon), np.nan, np.float32)
        # No fast path for rotary embeddings (not additive) or insulin on board (reset in each context).
        if self._size.position_kind == "sinusoidal" and not transforms.uses_iob:
            for run in np.split(
                np.arange(len(starts)), np.flatnonzero(np.diff(starts) != 1) + 1
            ):
                for chunk in (
                    run[i : i + _CHUNK_CONTEXTS]
                    for i in range(0, len(run), _CHUNK_CONTEXTS)
                ):
                    series = steps[
                        starts[chunk[0]] : starts[chunk[-1]] + shape.context_len
                    ]
                    with np.errstate(all="ignore"), _unbuffered_rows():
                        scaled[chunk] = self._encode(transforms.inputs(series[None])[0])
        if len(fallback_idx := np.flatnonzero(~np.isfinite(scaled).all(axis=1))):
            contexts = steps[starts[fallback_idx, None] + np.arange(shape.context_len)]
            scaled[fallback_idx] = self._network.forecast(transforms.inputs(contexts))
        return transforms.unscale_targets(scaled)

    def _encode(self, series: np.ndarray) -> np.ndarray:
        """Return scaled forecasts for all contexts in ``series``, with NaN where the softmax underflows."""
        shape, fused = self._spec.shape, self._maps
        content = fused["embed"] @ np.vstack(
            [series.T, np.ones(len(series))], dtype=np.float32
        )
        h = np.add(
            sliding_window_view(content, shape.context_len, axis=1),
            self._positions[:, None],
            order="C",
        )
        for n in range(self._size.n_layers):
            h_query = (
                np.ascontiguousarray(h[..., -shape.horizon :])
                if n == self._size.n_layers - 1
                else h
            )
            attended = (
                self._attention(fused[n, "qkv"], h, h_query)
                if n
                else self._shared_attention(content, h_query.shape[2])
            )
            h = _add_and_norm(
                _apply_linear(fused[n, "out"], attended),
                _apply_linear(fused[n, "around_attention"], h_query),
            )
            ff_hidden = _apply_linear(fused[n, "ff1"], h)
            h = _add_and_norm(
                _apply_linear(fused[n, "ff2"], np.maximum(ff_hidden, 0, out=ff_hidden)),
                _apply_linear(fused[n, "around_ff"], h),
            )
        return _apply_linear(fused["head"], h)[0]

    def _shared_attention(self, content: np.ndarray, n_out: int) -> np.ndarray:
        n_heads = self._size.n_heads
        n_steps = self._spec.shape.context_len
        (queries, keys, values), (pos_queries, pos_keys, pos_values) = (
            (self._maps[0, "qkv"] @ x).reshape(3, n_heads, -1, x.shape[1])
            for x in (content, self._positions)
        )
        queries = queries[..., n_steps - n_out :]
        pos_queries = pos_queries[..., -n_out:]

        def exp_scores(k, q):
            """Return ``exp(scores - max)``, which is at most 1. The per-query maximum cancels in the softmax."""
            scores = k.swapaxes(1, 2) @ q
            scores -= scores.max(axis=1, keepdims=True)
            return np.exp(scores, out=scores)

        # Views of shape (contexts, heads, keys, queries). Content shifts one step per context; positions are fixed.
        content_content = sliding_window_view(
            exp_scores(keys, queries), (n_steps, n_out), axis=(1, 2)
        )
        content_content = content_content.diagonal(axis1=1, axis2=2).transpose(
            3, 0, 1, 2
        )
        content_pos = sliding_window_view(
            exp_scores(keys, pos_queries), n_steps, axis=1
        ).transpose(1, 0, 3, 2)
        pos_content = sliding_window_view(
            exp_scores(pos_keys, queries), n_out, axis=2
        ).transpose(2, 0, 1, 3)
        pos_pos = exp_scores(pos_keys, pos_queries)
        values = np.add(
            sliding_window_view(values, n_steps, axis=2).transpose(2, 0, 1, 3),
            pos_values,
            order="C",
        )

        attended = np.empty(
            (n_heads, values.shape[2], len(content_content), n_out), np.float32
        )
        denom = np.empty((len(content_content), n_heads, n_out), np.float32)
        ones = np.ones(n_steps, np.float32)
        block_size = max(1, _ATTENTION_CELLS // pos_pos.size)
        for block in (
            slice(i, i + block_size) for i in range(0, len(content_content), block_size)
        ):
            attn = np.multiply(content_content[block], pos_content[block], order="C")
            attn *= content_pos[block]
            attn *= pos_pos
            np.matmul(values[block], attn, out=attended.transpose(2, 0, 1, 3)[block])
            np.matmul(ones, attn, out=denom[block])
        attended *= (
            np.where(denom > _MIN_SOFTMAX_SUM, 1 / denom, np.nan)
            .swapaxes(0, 1)
            .copy()[:, None]
        )
        return attended.reshape(-1, len(content_content), n_out)

    def _attention(
        self, qkv_weight: np.ndarray, h: np.ndarray, h_query: np.ndarray
    ) -> np.ndarray:
        def split_heads(x):
            return x.reshape(self._size.n_heads, -1, *x.shape[1:]).swapaxes(1, 2)

        queries, keys, values = (
            split_heads(_apply_linear(w, x))
            for w, x in zip(np.split(qkv_weight, 3), (h_query, h, h))
        )
        attn = np.empty(
            (h.shape[2], self._size.n_heads, *h_query.shape[1:]), np.float32
        )
        np.matmul(keys.swapaxes(2, 3), queries, out=attn.transpose(1, 2, 0, 3))
        attn -= attn.max(axis=0)
        np.exp(attn, out=attn)
        attended = values @ attn.transpose(1, 2, 0, 3) / attn.sum(axis=0)[:, :, None]
        return attended.swapaxes(1, 2).reshape(-1, *h_query.shape[1:])


@contextmanager
def _unbuffered_rows() -> Iterator[None]:
    """Temporarily shrink NumPy's ufunc buffer to avoid the cost of copying rows shorter than the buffer."""
    previous_bufsize = np.setbufsize(48)
    try:
        yield
    finally:
        np.setbufsize(previous_bufsize)


def _apply_linear(matrix: np.ndarray, x: np.ndarray) -> np.ndarray:
    return (matrix @ x.reshape(len(x), -1)).reshape(-1, *x.shape[1:])


def _add_and_norm(x: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Add two centred activations, scale the sum to unit variance and append the constant bias feature."""
    x += residual
    normed = np.empty((len(x) + 1, *x.shape[1:]), x.dtype)
    inv_std = 1 / np.sqrt(np.einsum("fws,fws->ws", x, x) / len(x) + NORM_EPSILON)
    np.multiply(x, inv_std, out=normed[:-1])
    normed[-1] = 1
    return normed


def _fuse_linear_layers(model: Forecaster) -> dict:
    """Fuse each linear layer with the weight and bias of the preceding layer norm into a single matrix."""
    architecture = model.spec.architecture
    tensors = architecture.unpack(model.weights.astype(float))
    d_model = architecture.d_model

    def add_bias(name, matrix):
        return np.column_stack(
            [matrix[:, :-1], matrix[:, -1] + tensors[f"{name}.bias"]]
        )

    def fuse_linear(name, input_affine):
        return add_bias(name, tensors[f"{name}.weight"] @ input_affine)

    def build_norm_affine(name):
        return add_bias(
            name, tensors[f"{name}.weight"][:, None] * np.eye(d_model, d_model + 1)
        )

    def subtract_mean(matrix):
        return matrix - matrix.mean(axis=0)

    identity, input_affine = np.eye(architecture.n_inputs + 1), np.eye(
        d_model, d_model + 1
    )
    fused = {
        "embed": np.vstack(
            [fuse_linear("embed", identity[:-1]) * math.sqrt(d_model), identity[-1]]
        )
    }
    for n in range(architecture.n_layers):
        layer = f"layers.{n}"
        fused[n, "qkv"] = fuse_linear(f"{layer}.qkv", input_affine)
        fused[n, "qkv"][:d_model] /= math.sqrt(d_model // architecture.n_heads)
        fused[n, "out"] = subtract_mean(tensors[f"{layer}.out.weight"])
        fused[n, "around_attention"] = subtract_mean(
            add_bias(f"{layer}.out", input_affine)
        )
        fused[n, "ff1"] = fuse_linear(
            f"{layer}.ff1", build_norm_affine(f"{layer}.norm1")
        )
        fused[n, "ff2"] = subtract_mean(tensors[f"{layer}.ff2.weight"])
        fused[n, "around_ff"] = subtract_mean(
            add_bias(f"{layer}.ff2", build_norm_affine(f"{layer}.norm1"))
        )
        input_affine = build_norm_affine(f"{layer}.norm2")
    fused["head"] = fuse_linear("head", input_affine)
    return {name: matrix.astype(np.float32) for name, matrix in fused.items()}
