"""Post-norm Transformer encoder, evaluated on one mini-batch inside a Spark task.

Activations have shape ``(features, windows, steps)``, and attention weights have the key axis first. Reductions and
broadcasts then run over long contiguous rows, which NumPy handles much faster than many short ones.

For a small model, allocating arrays and views costs as much as the arithmetic. Buffers are therefore preallocated
and the NumPy calls that fill them are recorded once, then replayed for every batch of the same size.

As attention becomes more peaked, the smallest weights become subnormal floats, which many CPUs multiply much more
slowly. Training flushes them to zero so they do not propagate and make each step slower as the model converges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np

from pumpcast.model.architecture import Architecture

# Wavelength base for both positional encodings, and the epsilon added to the variance in layer normalisation.
POSITION_BASE = 10000.0
NORM_EPSILON = 1e-5

# Split batches into chunks of about this many activation elements so that they fit in a core's cache.
_CHUNK_CELLS = 2**17

# Also flush values within about this factor of the subnormal range, as their next product would be subnormal.
# A much wider margin is no faster and occasionally changes the last digit of a gradient.
_SUBNORMAL_MARGIN = 2**11


def sinusoidal_table(d_model: int, n_steps: int) -> np.ndarray:
    """Return the additive positional encoding per feature and step: sine for even features, cosine for odd."""
    feature = np.arange(d_model)[:, None, None]
    angles = np.arange(n_steps) / POSITION_BASE ** ((feature - feature % 2) / d_model)
    return np.where(feature % 2, np.cos(angles), np.sin(angles))


class RotaryEmbedding:
    """Rotary position embedding (Su et al., arXiv:2104.09864). Rotates adjacent feature pairs within each head."""

    def __init__(self, d_model: int, head_dim: int, n_steps: int, dtype) -> None:
        dim_idx = (np.arange(d_model) % head_dim)[:, None, None]
        is_paired = dim_idx < head_dim - head_dim % 2
        pair_offset = np.where(dim_idx % 2, -1, 1) * is_paired
        angles = (
            np.arange(n_steps)
            * is_paired
            / POSITION_BASE ** ((dim_idx - dim_idx % 2) / head_dim)
        )
        self._partner = np.arange(d_model) + pair_offset.ravel()
        self._cos = np.cos(angles).astype(dtype)
        self._sin = (-pair_offset * np.sin(angles)).astype(dtype)

    def __call__(self, x: np.ndarray, direction: int = 1) -> np.ndarray:
        """Return a rotated copy of ``x``, the final steps of a context. Direction -1 inverts the rotation."""
        rotated = x.copy()
        self.in_place(rotated, direction)()
        return rotated

    def in_place(self, x: np.ndarray, direction: int = 1) -> Callable[[], None]:
        """Return a function that rotates the current contents of ``x`` in place on each call."""
        # Repeat the tables per window so that each multiply is one long contiguous loop instead of many short ones.
        cos, sin = (
            table[..., -x.shape[2] :].repeat(x.shape[1], 1)
            for table in (self._cos, direction * self._sin)
        )

        def rotate():
            swapped = x.take(self._partner, 0)
            swapped *= sin
            np.add(np.multiply(x, cos, x), swapped, x)

        return rotate


class Network:
    """Maps inputs ``(windows, steps, channels)`` to scaled forecasts ``(windows, horizon)``.

    Computation uses the dtype of ``weights`` and reflects in-place updates to that vector.
    """

    def __init__(
        self,
        architecture: Architecture,
        weights: np.ndarray,
        n_steps: int,
        horizon: int,
        dropout: float = 0.0,
        seed=0,
    ) -> None:
        self._gradient = np.zeros(len(weights), weights.dtype)
        self._new_pass = partial(
            _Pass,
            architecture,
            weights,
            n_steps,
            horizon,
            dropout,
            np.random.default_rng(seed),
        )
        # A batch splits into chunks of at most two distinct sizes.
        self._training_pass = lru_cache(maxsize=2)(
            partial(self._new_pass, for_training=True)
        )
        n_queries = n_steps if architecture.n_layers > 1 else horizon
        max_width = max(
            architecture.n_heads * n_queries,
            architecture.d_ff,
            3 * architecture.d_model,
        )
        self.chunk_size = max(8, _CHUNK_CELLS // (n_steps * max_width))

    def forecast(self, inputs: np.ndarray) -> np.ndarray:
        # A task may score with many models, so cache the buffers only for the duration of this call.
        scoring_pass = lru_cache(maxsize=1)(partial(self._new_pass, for_training=False))
        return np.concatenate(
            [
                scoring_pass(len(chunk)).run(chunk).copy()
                for chunk in self._in_chunks(inputs)
            ]
        )

    def loss_and_gradient(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the MAE loss and its gradient for a batch of any size. The next call overwrites the gradient."""
        self._gradient[:], loss = 0, 0.0
        for chunk, chunk_targets in zip(
            self._in_chunks(inputs), self._in_chunks(targets)
        ):
            training_pass = self._training_pass(len(chunk))
            training_pass.targets[...], training_pass.n_targets[...] = (
                chunk_targets,
                targets.size,
            )
            training_pass.run(chunk)
            self._gradient += training_pass.gradient
            loss += float(np.abs(training_pass.errors).sum()) / targets.size
        return loss, self._gradient

    def _in_chunks(self, batch):
        n_chunks = math.ceil(len(batch) / self.chunk_size)
        return [batch] if n_chunks == 1 else np.array_split(batch, n_chunks)


class _Pass:
    """Buffers and recorded calls for a forward pass over ``n_windows`` windows, plus the backward pass in training.

    Each layer method records its calls and returns its output buffer and a backward function. The backward function
    takes the output gradient, which it may overwrite, records the calls that compute the layer's parameter gradients
    and returns the input gradient buffer. Scoring does not use the backward functions.
    """

    def __init__(
        self,
        size: Architecture,
        weights: np.ndarray,
        n_steps: int,
        horizon: int,
        dropout: float,
        rng: np.random.Generator,
        n_windows: int,
        for_training: bool,
    ) -> None:
        self._size = size
        self._dtype = weights.dtype
        self._tensors = size.unpack(weights)
        self._calls = []
        self._dropout = dropout
        self._rng = rng
        self._head_width = size.d_model // size.n_heads
        self._for_training = for_training
        is_rotary = size.position_kind == "rotary"
        self._rotation = (
            RotaryEmbedding(size.d_model, self._head_width, n_steps, self._dtype)
            if is_rotary
            else None
        )
        # One buffer holds all dropout masks, each with up to four elements of padding.
        layer_mask_size = (
            n_windows
            * n_steps
            * (3 * size.d_model + size.d_ff + size.n_heads * n_steps)
            + 5 * 4
        )
        self._masks = self._new(size.n_layers * layer_mask_size if dropout else 0)
        self._n_masked = 0
        self._inputs = self._new(size.n_inputs, n_windows, n_steps)
        self._forecast, backward = self._encode(horizon)
        if for_training:
            self.gradient, self.targets = self._new(len(weights)), self._new(
                n_windows, horizon
            )
            self._gradients, self.n_targets = size.unpack(self.gradient), self._new()
            self.errors = self._do(np.subtract, self._forecast, self.targets)
            backward(
                self._update(np.divide, self._do(np.sign, self.errors), self.n_targets)
            )

    def run(self, inputs: np.ndarray) -> np.ndarray:
        """Replay the recorded calls and return the forecast buffer, which the next run overwrites."""
        self._inputs[...] = inputs.transpose(2, 0, 1)
        if self._dropout:
            # 16 random bits per value are enough, and much cheaper to generate than a random float.
            random_bits = self._rng.bit_generator.random_raw(self._n_masked // 4).view(
                np.uint16
            )
            masks = self._masks[: self._n_masked]
            masks[:] = random_bits >= int(self._dropout * 2**16)
            masks *= 1 / (1 - self._dropout)
        for call in self._calls:
            call()
        return self._forecast

    def _encode(self, horizon):
        d_model, embed_scale, backward_fns = (
            self._size.d_model,
            math.sqrt(self._size.d_model),
            [],
        )
        h, embed_backward = self._linear("embed", self._inputs)
        self._update(np.multiply, h, embed_scale)
        if not self._rotation:
            self._update(
                np.add,
                h,
                sinusoidal_table(d_model, h.shape[2])
                .astype(self._dtype)
                .repeat(h.shape[1], 1),
            )
            h, dropout_backward = self._drop(h)
            backward_fns.append(dropout_backward)
        for n in range(self._size.n_layers):
            # Only the last `horizon` outputs form the forecast, so the final layer skips the other steps.
            n_out = horizon if n == self._size.n_layers - 1 else h.shape[2]
            h, attn_backward = self._add_and_norm(
                f"layers.{n}.norm1", h, *self._attention(f"layers.{n}", h, n_out)
            )
            h, ff_backward = self._add_and_norm(
                f"layers.{n}.norm2", h, *self._feed_forward(f"layers.{n}", h)
            )
            backward_fns += [attn_backward, ff_backward]
        forecast, head_backward = self._linear("head", h)

        def backward(grad):
            grad = head_backward(grad[None])
            for backward_fn in reversed(backward_fns):
                grad = backward_fn(grad)
            embed_backward(
                self._update(np.multiply, grad, embed_scale), needs_input_grad=False
            )

        return forecast[0], backward

    def _attention(self, layer, h, n_out):
        d_model, n_windows, n_steps = h.shape
        scale = 1 / math.sqrt(self._head_width)

        def apply_rope(x, direction=1):
            if self._rotation:
                self._calls.append(self._rotation.in_place(x, direction))
            return x

        def split_heads(x):
            return x.reshape(-1, self._head_width, *x.shape[1:]).swapaxes(1, 2)

        def pairwise_dot(k, q):
            """Compute per-head dot products with shape ``(keys, heads, windows, queries)``."""
            products = self._new(n_steps, self._size.n_heads, n_windows, n_out)
            self._do(
                np.matmul,
                split_heads(k).swapaxes(2, 3),
                split_heads(q),
                out=products.transpose(1, 2, 0, 3),
            )
            return products

        def weighted_sum(x, pair_weights, over_keys, out=None):
            """Compute weighted sums of ``x``, over the keys for each query or over the queries for each key."""
            pair_weights = pair_weights.transpose(
                (1, 2, 0, 3) if over_keys else (1, 2, 3, 0)
            )
            sums = (
                self._new(d_model, n_windows, pair_weights.shape[3])
                if out is None
                else out
            )
            if over_keys or n_out == n_steps:
                self._do(np.matmul, split_heads(x), pair_weights, out=split_heads(sums))
            else:
                # With few queries the transposed product is faster, especially if some weights are subnormal.
                sums_t = self._new(
                    self._size.n_heads, n_windows, n_steps, self._head_width
                )
                self._do(
                    np.matmul,
                    pair_weights.swapaxes(2, 3),
                    self._copy(split_heads(x).swapaxes(2, 3)),
                    out=sums_t,
                )
                self._copy(sums_t.swapaxes(2, 3), out=split_heads(sums))
            return sums

        qkv, qkv_backward = self._linear(f"{layer}.qkv", h)
        queries, keys, values = qkv.reshape(3, *h.shape)
        queries, keys = apply_rope(
            self._do(np.multiply, queries[..., -n_out:], scale)
        ), apply_rope(keys)
        attn = pairwise_dot(keys, queries)
        self._update(np.subtract, attn, self._reduce(np.maximum, attn))
        self._update(np.exp, attn)
        self._update(
            np.multiply, attn, self._do(np.divide, 1, self._reduce(np.add, attn))
        )
        dropout_out, dropout_backward = self._drop(attn, in_place=False)
        attended = weighted_sum(values, dropout_out, over_keys=True)
        output, proj_backward = self._linear(
            f"{layer}.out", self._flush(attended) if self._for_training else attended
        )

        def backward(grad):
            grad = proj_backward(grad)
            grad_qkv = np.zeros((3, *h.shape), self._dtype)
            self._flush(
                weighted_sum(grad, dropout_out, over_keys=False, out=grad_qkv[2])
            )
            # Do not flush earlier: even the smallest attention weight can break a rounding tie in a weighted sum.
            self._flush(attn)
            grad_scores = dropout_backward(pairwise_dot(values, grad))
            expected_grad = self._einsum(
                "k...,k...->...", grad_scores, attn, out=self._new(*attn.shape[1:])
            )
            self._flush(
                self._update(
                    np.multiply,
                    self._update(np.subtract, grad_scores, expected_grad),
                    attn,
                )
            )
            grad_q = apply_rope(
                self._update(
                    np.multiply, weighted_sum(keys, grad_scores, over_keys=True), scale
                ),
                -1,
            )
            self._copy(grad_q, out=grad_qkv[0, ..., -n_out:])
            apply_rope(
                weighted_sum(queries, grad_scores, over_keys=False, out=grad_qkv[1]), -1
            )
            return qkv_backward(grad_qkv)

        return output, backward

    def _feed_forward(self, layer, h):
        ff_hidden, ff1_backward = self._linear(f"{layer}.ff1", h)
        activations, dropout_backward = self._drop(
            self._update(np.maximum, ff_hidden, 0)
        )
        output, ff2_backward = self._linear(f"{layer}.ff2", activations)

        def backward(grad):
            is_active = self._do(
                np.greater, activations, 0, out=np.empty(activations.shape, bool)
            )
            return ff1_backward(
                self._update(
                    np.multiply, dropout_backward(ff2_backward(grad)), is_active
                )
            )

        return output, backward

    def _add_and_norm(self, name, h, sublayer_out, sublayer_backward):
        d_model, n_windows, n_out = sublayer_out.shape
        weight, bias = (
            self._tensors[f"{name}.{param}"][:, None, None]
            for param in ("weight", "bias")
        )

        def mean(x):
            return self._update(np.divide, self._reduce(np.add, x), d_model)

        def mean_product(x, y):
            return self._update(
                np.divide,
                self._einsum("fws,fws->ws", x, y, out=self._new(n_windows, n_out)),
                d_model,
            )

        normed, dropout_backward = self._drop(sublayer_out)
        self._update(np.add, normed, h[..., -n_out:])
        self._update(np.subtract, normed, mean(normed))
        variance = self._update(np.add, mean_product(normed, normed), NORM_EPSILON)
        inv_std = self._do(np.divide, 1, self._update(np.sqrt, variance))
        self._update(np.multiply, normed, inv_std)

        def backward(grad):
            self._einsum(
                "fws,fws->f", grad, normed, out=self._gradients[f"{name}.weight"]
            )
            self._einsum("fws->f", grad, out=self._gradients[f"{name}.bias"])
            self._update(np.multiply, grad, weight)
            correction = self._update(
                np.add,
                self._update(np.multiply, normed, mean_product(grad, normed)),
                mean(grad),
            )
            self._update(
                np.multiply, self._update(np.subtract, grad, correction), inv_std
            )
            grad_input = sublayer_backward(dropout_backward(grad, out=normed))
            self._update(np.add, grad_input[..., -n_out:], grad)
            return grad_input

        return (
            self._update(np.add, self._do(np.multiply, normed, weight), bias),
            backward,
        )

    def _linear(self, name, x):
        weight = self._tensors[f"{name}.weight"]
        x_flat = x.reshape(len(x), -1)
        y = self._do(
            np.matmul, weight, x_flat, out=self._new(len(weight), x_flat.shape[1])
        )
        self._update(np.add, y, self._tensors[f"{name}.bias"][:, None])

        def backward(grad, needs_input_grad=True):
            """Backpropagate, storing the input gradient in ``x``, whose values no earlier layer needs."""
            grad = grad.reshape(len(weight), -1)
            self._do(np.matmul, grad, x_flat.T, out=self._gradients[f"{name}.weight"])
            self._einsum("fn->f", grad, out=self._gradients[f"{name}.bias"])
            if needs_input_grad:
                # With a single output this is an outer product, for which matmul has no fast path.
                self._do(
                    np.matmul if len(weight) > 1 else np.multiply,
                    weight.T,
                    grad,
                    out=x_flat,
                )
            return x

        return y.reshape(-1, *x.shape[1:]), backward

    def _drop(self, x, in_place=True):
        if not self._dropout:
            return x, lambda grad, out=None: grad
        mask = self._masks[self._n_masked :][: x.size].reshape(x.shape)
        self._n_masked += (x.size // 4 + 1) * 4
        masked = self._do(np.multiply, x, mask, out=x if in_place else None)
        return masked, lambda grad, out=None: self._do(
            np.multiply, grad, mask, out=grad if out is None else out
        )

    def _flush(self, x):
        """Flush subnormal and near-subnormal values to zero by adding and then subtracting a small offset."""
        finfo = np.finfo(self._dtype)
        offset = _SUBNORMAL_MARGIN * finfo.smallest_normal / finfo.eps
        return self._update(np.subtract, self._update(np.add, x, offset), offset)

    def _new(self, *shape):
        return np.empty(shape, self._dtype)

    def _copy(self, x, out=None):
        out = self._new(*x.shape) if out is None else out
        self._calls.append(partial(np.copyto, out, x))
        return out

    def _do(self, ufunc, *operands, out=None):
        operands = [
            x if isinstance(x, np.ndarray) else np.array(x, self._dtype)
            for x in operands
        ]
        out = self._new(*np.broadcast(*operands).shape) if out is None else out
        self._calls.append(partial(ufunc, *operands, out))
        return out

    def _update(self, ufunc, x, *operands):
        return self._do(ufunc, x, *operands, out=x)

    def _reduce(self, ufunc, x):
        out = self._new(*x.shape[1:])
        self._calls.append(partial(ufunc.reduce, x, 0, None, out))
        return out

    def _einsum(self, subscripts, *operands, out):
        self._calls.append(partial(np.einsum, subscripts, *operands, out=out))
        return out
