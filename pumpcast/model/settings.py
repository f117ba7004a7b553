"""The five model variants and the settings for a training run."""

from __future__ import annotations

from dataclasses import dataclass

from pumpcast.domain import CHANNELS
from pumpcast.model.architecture import Architecture
from pumpcast.model.optimizer import STOP_PATIENCE


@dataclass(frozen=True)
class Variant:
    """Input features, positional encoding and dropout rate of a forecaster."""

    name: str
    position_kind: str = "sinusoidal"
    uses_iob: bool = False
    n_components: int | None = None
    dropout: float = 0.2

    @property
    def n_inputs(self) -> int:
        return self.n_components or len(CHANNELS) + self.uses_iob


VARIANTS = {
    "baseline": Variant("baseline", dropout=0.1),
    "iob": Variant("iob", uses_iob=True),
    "pca": Variant("pca", n_components=2),
    "rope": Variant("rope", position_kind="rotary"),
    "rope_iob_pca": Variant(
        "rope_iob_pca", position_kind="rotary", uses_iob=True, n_components=3
    ),
}


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for a training run. The defaults give the full model with 3.1 million parameters.

    ``n_shards`` model replicas train in parallel, one per task, and are averaged after about ``sync_batches``
    mini-batches each and at the end of every epoch. Like the batch size, both settings affect the trained model, so
    neither is derived from the cluster or data size. Increase ``n_shards`` to use more cores on a large dataset.
    """

    d_model: int = 256
    n_heads: int = 8
    n_layers: int = 4
    d_ff: int = 1024
    batch_size: int = 64
    learning_rate: float = 1e-4
    max_epochs: int = 100
    patience: int = STOP_PATIENCE
    seed: int = 42
    n_shards: int = 8
    sync_batches: int = 256

    def __post_init__(self) -> None:
        counts = [
            self.batch_size,
            self.max_epochs,
            self.patience,
            self.n_shards,
            self.sync_batches,
        ]
        if min(counts) < 1 or self.learning_rate <= 0:
            raise ValueError(f"counts and the learning rate must be positive: {self}")

    def architecture(self, variant: Variant) -> Architecture:
        dims = self.d_model, self.n_heads, self.n_layers, self.d_ff
        return Architecture(variant.n_inputs, variant.position_kind, *dims)


# A small model that converges quickly on CPU cores, for comparing variants.
COMPACT = TrainingSettings(
    d_model=16,
    n_heads=2,
    n_layers=1,
    d_ff=32,
    batch_size=16,
    learning_rate=1e-2,
    max_epochs=40,
    n_shards=4,
)
