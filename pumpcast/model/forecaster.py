"""A complete forecasting model: window shape, architecture, transforms and weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

import numpy as np

from pumpcast.domain import HORIZON, WindowShape
from pumpcast.model.architecture import Architecture
from pumpcast.model.network import Network
from pumpcast.model.transforms import Transforms


@dataclass(frozen=True)
class ModelSpec:
    """Model configuration, excluding the weights. Stored as one row of a settings table."""

    model_id: str
    variant_name: str
    shape: WindowShape
    architecture: Architecture
    transforms: Transforms

    def __post_init__(self) -> None:
        if self.shape.context_len < self.shape.horizon:
            raise ValueError(
                f"the network gives one value per context step, too few for {self.shape}"
            )

    @classmethod
    def from_row(cls, row: Mapping) -> ModelSpec:
        transforms = Transforms.from_row(row)
        hparams = (
            row[name]
            for name in ("position_kind", "d_model", "n_heads", "n_layers", "d_ff")
        )
        shape = WindowShape(row["context_len"], row.get("horizon") or HORIZON)
        return cls(
            row["model_id"],
            row["variant_name"],
            shape,
            Architecture(transforms.n_inputs, *hparams),
            transforms,
        )

    def to_row(self) -> dict:
        identifiers = {"model_id": self.model_id, "variant_name": self.variant_name}
        return (
            identifiers
            | asdict(self.shape)
            | asdict(self.architecture)
            | self.transforms.to_row()
        )

    def network(self, weights: np.ndarray, dropout: float = 0.0, seed=0) -> Network:
        return Network(
            self.architecture,
            weights,
            self.shape.context_len,
            self.shape.horizon,
            dropout,
            seed,
        )


@dataclass(frozen=True, eq=False)
class Forecaster:
    spec: ModelSpec
    weights: np.ndarray = field(repr=False)
