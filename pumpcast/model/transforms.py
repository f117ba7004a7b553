"""Fitted preprocessing from raw readings to network inputs: insulin on board (IOB), standardisation and PCA."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields

import numpy as np

from pumpcast.domain import CHANNELS, InsulinAction


@dataclass(frozen=True)
class Transforms:
    """Scalers for contexts and targets, with an optional PCA projection of the scaled steps."""

    uses_iob: bool
    x_mean: list[float]
    x_scale: list[float]
    y_mean: float
    y_scale: float
    pca_center: list[float] | None = None
    pca_loadings: list[list[float]] | None = None
    action_minutes: int = InsulinAction.action_minutes
    interval_minutes: int = InsulinAction.interval_minutes

    def __post_init__(self) -> None:
        channel_params = [self.x_mean, self.x_scale]
        if self.pca_loadings is not None:
            channel_params += [self.pca_center or [], *self.pca_loadings]
        if any(
            len(values) != len(CHANNELS) + self.uses_iob for values in channel_params
        ):
            raise ValueError(
                f"scalers and components need one value per channel: {self}"
            )

    @classmethod
    def from_row(cls, row: Mapping) -> Transforms:
        return cls(
            **{
                field.name: row[field.name]
                for field in fields(cls)
                if row.get(field.name) is not None
            }
        )

    def to_row(self) -> dict:
        return asdict(self)

    @property
    def insulin(self) -> InsulinAction:
        return InsulinAction(self.action_minutes, self.interval_minutes)

    @property
    def is_sound(self) -> bool:
        """Whether all values are finite and all scales are positive."""
        scales = np.array([*self.x_scale, self.y_scale], float)
        other_params = [
            *self.x_mean,
            self.y_mean,
            *(self.pca_center or ()),
            *np.ravel(self.pca_loadings or ()),
        ]
        return bool(
            np.isfinite(np.append(scales, np.array(other_params, float))).all()
            and (scales > 0).all()
        )

    @property
    def n_inputs(self) -> int:
        return len(self.x_mean if self.pca_loadings is None else self.pca_loadings)

    def inputs(self, contexts: np.ndarray) -> np.ndarray:
        """Convert raw contexts ``(windows, steps, channels)`` to network inputs, for both training and serving."""
        if self.uses_iob:
            doses = (
                contexts[..., CHANNELS.index("meal")]
                + contexts[..., CHANNELS.index("bolus")]
            )
            iob = self.insulin.on_board(
                doses.ravel(), np.full(len(doses), doses.shape[1])
            )
            contexts = np.dstack([contexts, iob.reshape(doses.shape)])
        scaled = (contexts - self.x_mean) / self.x_scale
        return (
            scaled
            if self.pca_loadings is None
            else (scaled - self.pca_center) @ np.transpose(self.pca_loadings)
        )

    def scale_targets(self, glucose: np.ndarray) -> np.ndarray:
        return (glucose - self.y_mean) / self.y_scale

    def unscale_targets(self, scaled: np.ndarray) -> np.ndarray:
        return scaled * self.y_scale + self.y_mean


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of channels, computed by a single Spark aggregation."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    def first(self, n_channels: int) -> Moments:
        if n_channels > len(self.mean):
            raise ValueError(
                f"{n_channels} channels are needed, but only {len(self.mean)} were measured"
            )
        return Moments(
            self.n, self.mean[:n_channels], self.covariance[:n_channels, :n_channels]
        )

    def rounded(self) -> Moments:
        """Round to float32 precision to drop the trailing digits that depend on Spark's partitioning."""
        return Moments(
            self.n,
            *(
                values.astype(np.float32).astype(float)
                for values in (self.mean, self.covariance)
            ),
        )

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation, or 1 for a constant channel."""
        std = np.sqrt(np.diag(self.covariance))
        return np.where(std > 0, std, 1.0)

    def principal_components(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the PCA sample variances and loadings of the standardised channels, by descending variance.

        A component's sign is arbitrary, so it is fixed by making the largest-magnitude loading positive.
        """
        scaled_cov = (
            self.covariance
            / np.outer(self.scale, self.scale)
            * self.n
            / max(self.n - 1, 1)
        )
        variances, eigenvectors = np.linalg.eigh(scaled_cov)
        loadings = eigenvectors.T[::-1]
        dominant_loadings = loadings[
            np.arange(len(loadings)), np.abs(loadings).argmax(axis=1)
        ]
        return (
            np.maximum(variances[::-1], 0),
            loadings * np.sign(dominant_loadings)[:, None],
        )

    def reconstruction_error(self, other: Moments, n_components: int) -> np.ndarray:
        """Return the per-channel reconstruction MSE of ``other`` using this instance's scaling and top components."""
        dropped_components = self.principal_components()[1][n_components:]
        residual_projection = dropped_components.T @ dropped_components
        offset = other.mean - self.mean
        second_moment = (other.covariance + np.outer(offset, offset)) / np.outer(
            self.scale, self.scale
        )
        return np.maximum(
            np.diag(residual_projection @ second_moment @ residual_projection), 0
        )


@dataclass(frozen=True)
class TrainStatistics:
    """Training split statistics needed to fit the transforms of any variant."""

    steps: Moments
    targets: Moments
    insulin: InsulinAction

    def transforms(
        self, uses_iob: bool = False, n_components: int | None = None
    ) -> Transforms:
        moments = self.steps.first(len(CHANNELS) + uses_iob)
        pca_params = {}
        if n_components is not None:
            if not 1 <= n_components <= len(moments.mean):
                raise ValueError(
                    f"{len(moments.mean)} channels cannot give {n_components} components"
                )
            # Standardised training steps already have zero mean.
            loadings = moments.principal_components()[1][:n_components]
            pca_params = {
                "pca_center": [0.0] * len(moments.mean),
                "pca_loadings": loadings.tolist(),
            }
        scalers = (
            moments.mean.tolist(),
            moments.scale.tolist(),
            self.targets.mean.item(),
            self.targets.scale.item(),
        )
        return Transforms(uses_iob, *scalers, **pca_params, **asdict(self.insulin))
