"""Transformer encoder dimensions and the layout of its tensors in a flat weight vector."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

POSITION_KINDS = ("sinusoidal", "rotary")


def _linear(name, n_out, n_in) -> dict:
    return {f"{name}.weight": (n_out, n_in), f"{name}.bias": (n_out,)}


def _layer_norm_shapes(name, width) -> dict:
    return {f"{name}.weight": (width,), f"{name}.bias": (width,)}


def outer_shapes(n_inputs, d_model) -> dict:
    """Return the tensor shapes of the embedding and output head. Dimensions may be numbers or Columns."""
    return _linear("embed", d_model, n_inputs) | _linear("head", 1, d_model)


def layer_shapes(d_model, d_ff) -> dict:
    """Return the tensor shapes of one encoder layer. Dimensions may be numbers or Columns."""
    attention = (
        _linear("qkv", 3 * d_model, d_model)
        | _linear("out", d_model, d_model)
        | _layer_norm_shapes("norm1", d_model)
    )
    return (
        attention
        | _linear("ff1", d_ff, d_model)
        | _linear("ff2", d_model, d_ff)
        | _layer_norm_shapes("norm2", d_model)
    )


@dataclass(frozen=True)
class Architecture:
    n_inputs: int
    position_kind: str
    d_model: int
    n_heads: int
    n_layers: int
    d_ff: int

    def __post_init__(self) -> None:
        if self.position_kind not in POSITION_KINDS:
            raise ValueError(
                f"position_kind must be one of {POSITION_KINDS}, not {self.position_kind!r}"
            )
        if min(self.n_inputs, self.d_model, self.n_heads, self.n_layers, self.d_ff) < 1:
            raise ValueError(f"all sizes must be positive: {self}")
        if self.d_model % self.n_heads:
            raise ValueError(f"{self.n_heads} heads do not divide width {self.d_model}")

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor shapes by name, in the order of the flat weight vector."""
        layer = layer_shapes(self.d_model, self.d_ff)
        layers = {
            f"layers.{n}.{name}": dims
            for n in range(self.n_layers)
            for name, dims in layer.items()
        }
        return outer_shapes(self.n_inputs, self.d_model) | layers

    @property
    def n_parameters(self) -> int:
        return sum(map(math.prod, self.shapes.values()))

    def unpack(self, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split ``flat_weights`` into named tensor views that share its memory."""
        tensors, offset = {}, 0
        for name, dims in self.shapes.items():
            tensors[name] = flat_weights[offset : offset + math.prod(dims)].reshape(
                dims
            )
            offset += math.prod(dims)
        return tensors

    def random_weights(self, seed: int) -> np.ndarray:
        """Initialise linear layers uniformly within +/-1/sqrt(fan_in), and layer norms with gain 1 and bias 0."""
        rng = np.random.default_rng(seed)
        flat_weights = np.zeros(self.n_parameters, np.float32)
        tensors = self.unpack(flat_weights)
        for name, tensor in tensors.items():
            weight = tensors[name.rpartition(".")[0] + ".weight"]
            if weight.ndim == 2:
                tensor[:] = rng.uniform(-1, 1, tensor.shape) / math.sqrt(
                    weight.shape[1]
                )
            elif tensor is weight:
                tensor[:] = 1
        if self.position_kind == "sinusoidal":
            # Embeddings are later scaled by sqrt(d_model) and would otherwise dominate the positional encodings.
            tensors["embed.weight"] /= math.sqrt(self.d_model)
            tensors["embed.bias"] /= math.sqrt(self.d_model)
        return flat_weights
