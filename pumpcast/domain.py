"""Domain definitions shared by all jobs: channels, keys, window shapes and insulin action."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DOSES = ("basal", "meal", "bolus")
CHANNELS = ("glucose", *DOSES)
CHANNELS_WITH_IOB = (*CHANNELS, "iob")
SPLITS = ("train", "val", "test")

DAY_KEY = ("ptid", "log_date")
WINDOW_KEY = (*DAY_KEY, "window_no")

READING_MINUTES = 5
HORIZON = 12
CONTEXT_LENGTHS = (30, 60, 120)


@dataclass(frozen=True)
class WindowShape:
    """Context length and forecast horizon of a window, in consecutive readings."""

    context_len: int = 60
    horizon: int = HORIZON

    def __post_init__(self) -> None:
        if self.context_len < 1 or self.horizon < 1:
            raise ValueError(f"context length and horizon must be positive: {self}")

    @property
    def length(self) -> int:
        return self.context_len + self.horizon


@dataclass(frozen=True)
class InsulinAction:
    """Linear decay model for a bolus. Dose age increases by one interval per reading, regardless of timestamps."""

    action_minutes: int = 240
    interval_minutes: int = READING_MINUTES

    def __post_init__(self) -> None:
        if self.action_minutes < 1 or self.interval_minutes < 1:
            raise ValueError(
                f"action time and reading interval must be positive: {self}"
            )

    @property
    def steps(self) -> int:
        """Number of readings, including the current one, whose doses are still active."""
        return -(-self.action_minutes // self.interval_minutes)

    def remaining(self, age):
        """Return the active fraction of a dose after ``age`` readings (a number, array or Column below ``steps``)."""
        return 1 - age * self.interval_minutes / self.action_minutes

    def on_board(self, doses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return insulin on board per reading. ``doses`` concatenates independent series of the given ``lengths``."""
        indices = np.arange(len(doses)) + np.repeat(
            np.arange(len(lengths)) * self.steps, lengths
        )
        padded_doses = np.zeros(len(doses) + len(lengths) * self.steps + 1)
        padded_doses[indices] = doses
        return np.convolve(padded_doses, self.remaining(np.arange(self.steps)))[indices]
