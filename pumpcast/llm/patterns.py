"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

The cost depends only on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``contents`` lists its pieces as ``(length, copies)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def used(self) -> int:
        return sum(length * copies for length, copies in self.contents)


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_classes: int = 64, depth: int = 6
) -> list[Layout]:
    """Return layouts with exactly one slot per piece, using fitted patterns first and best fit for the remainder."""
    remaining = np.array(
        [histogram.get(length, 0) for length in range(capacity + 1)], np.int64
    )
    layouts = list(
        assign_pattern_lengths(
            fit_patterns(histogram, capacity, n_classes, depth), remaining
        )
    )
    return pack_residuals(layouts, dict(enumerate(remaining.tolist())), capacity)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int, n_classes: int, depth: int
) -> dict[tuple[int, ...], int]:
    """Return the repeat count per pattern that best approximates the histogram, rounded down.

    Lengths are rounded to one of ``n_classes`` classes. A pattern is up to ``depth`` classes that fill a sequence.
    """
    n_classes = min(n_classes, capacity)
    patterns, matrix = _enumerate_patterns(n_classes, depth)
    classes = np.rint(
        np.array(list(histogram), np.float64) * n_classes / capacity
    ).astype(np.intp)
    counts = np.bincount(
        classes, np.array(list(histogram.values()), np.float64), n_classes + 1
    )[1:]
    # Weight residuals by length, since a long leftover piece takes more space than a short one.
    weights = np.arange(1.0, n_classes + 1)
    total = max(counts.sum(), 1)
    repeats = np.floor(
        total
        * non_negative_least_squares(
            matrix * weights[:, None], counts * weights / total
        )
        + 1e-6
    )
    return {patterns[i]: int(repeats[i]) for i in np.flatnonzero(repeats)}


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise ``|a @ x - b|`` subject to ``x >= 0`` with the Lawson-Hanson active set method. The result is sparse."""
    norms = np.maximum(np.linalg.norm(a, axis=0), 1e-300)
    a = a / norms
    free, values = np.empty(0, np.intp), np.empty(0)
    for _ in range(30 * len(b)):
        neg_gradient = np.einsum("i,ij->j", b - a[:, free] @ values, a)
        neg_gradient[free] = 0
        if neg_gradient.max() <= 1e-9 * np.linalg.norm(b):
            break
        free = np.append(free, neg_gradient.argmax())
        values = np.append(values, 0)
        while (
            negative := (target := np.linalg.lstsq(a[:, free], b, rcond=None)[0]) < 0
        ).any():
            steps = values[negative] / (values[negative] - target[negative])
            values = values + steps.min() * (target - values)
            blocking = np.flatnonzero(negative)[steps.argmin()]
            free = np.delete(free, blocking)
            values = np.delete(values, blocking).clip(0)
        values = target
    x = np.zeros(a.shape[1])
    x[free] = values
    return x / norms


def assign_pattern_lengths(
    repeats: Mapping[tuple[int, ...], int], remaining: np.ndarray
) -> Iterator[Layout]:
    """Assign actual lengths to each pattern's classes, decrementing ``remaining`` (piece counts by length) in place.

    The selected lengths sum exactly to the capacity, so rounding to classes adds no padding. A pattern stops early
    once the remaining pieces in its classes cannot fill a sequence exactly.
    """
    for pattern, repeats_left in repeats.items():
        while repeats_left and (
            selected := Counter(_choose_exact_lengths(pattern, remaining.copy()))
        ):
            n = min(
                repeats_left,
                *(
                    int(remaining[length]) // copies
                    for length, copies in selected.items()
                ),
            )
            remaining[list(selected)] -= n * np.array(list(selected.values()))
            repeats_left -= n
            yield Layout(tuple(selected.items()), n)


def _choose_exact_lengths(pattern: tuple[int, ...], remaining: np.ndarray) -> list[int]:
    """Select the most frequent lengths that keep the running sum near the pattern's; the last pair makes it exact."""
    space, selected = len(remaining) - 1, []
    class_width = space / sum(pattern)
    for position, length_class in enumerate(pattern, 1):
        tail = pattern[position:]
        targets = [space - class_width * sum(tail)] + [
            class_width * length_class
        ] * bool(tail)
        low = math.ceil(max(targets) - class_width / 2)
        high = math.floor(min(targets) + class_width / 2)
        lengths = (
            np.arange(max(low, 1), min(high, space) + 1)
            if tail or not selected
            else np.array([space])
        )
        available = remaining[lengths]
        if len(tail) == 1:
            available = np.minimum(available, remaining[space - lengths]) // (
                1 + (2 * lengths == space)
            )
        if not available.any():
            return []
        selected.append(int(lengths[available.argmax()]))
        remaining[selected[-1]] -= 1
        space -= selected[-1]
    return selected


def pack_residuals(
    layouts: list[Layout], remaining: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Apply best-fit decreasing to piece counts: pack the longest first, into the tightest fit or a new sequence."""
    layouts_by_space: dict[int, list[Layout]] = {}
    free_spaces: list[int] = []

    def add_layout(layout: Layout, space: int) -> None:
        if space not in layouts_by_space:
            insort(free_spaces, space)
        layouts_by_space.setdefault(space, []).append(layout)

    for layout in [*layouts, Layout((), math.inf)]:
        add_layout(layout, capacity - layout.used)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            idx = bisect_left(free_spaces, length)
            space = free_spaces[idx]
            contents, repeats = layouts_by_space[space].pop()
            if not layouts_by_space[space]:
                del layouts_by_space[space], free_spaces[idx]
            copies = min(space // length, count)
            n = min(repeats, count // copies)
            add_layout(
                Layout((*contents, (length, copies)), n), space - length * copies
            )
            if repeats > n:
                add_layout(Layout(contents, repeats - n), space)
            count -= n * copies
    return [
        layout
        for space in free_spaces
        for layout in layouts_by_space[space]
        if layout.contents
    ]


@lru_cache(maxsize=1)
def _enumerate_patterns(
    n_classes: int, depth: int
) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Return all patterns, longest class first, and the class-by-pattern count matrix."""

    def generate_integer_partitions(
        total: int, max_parts: int, max_value: int
    ) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
            return
        for head in range(min(total, max_value), math.ceil(total / max_parts) - 1, -1):
            yield from (
                (head, *tail)
                for tail in generate_integer_partitions(
                    total - head, max_parts - 1, head
                )
            )

    patterns = list(generate_integer_partitions(n_classes, depth, n_classes))
    return patterns, np.stack(
        [np.bincount(pattern, minlength=n_classes + 1)[1:] for pattern in patterns],
        axis=1,
    )
