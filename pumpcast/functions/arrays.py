"""Expressions over context matrices and forecast vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpcast.domain import CHANNELS, WindowShape
from pumpcast.functions.columns import as_column


def context_matrix(steps: Column | str, shape: WindowShape) -> Column:
    """Return the steps of a window that are used as model input."""
    return F.slice(steps, 1, shape.context_len)


def target_vector(steps: Column | str, shape: WindowShape) -> Column:
    """Return the glucose values of the horizon steps that follow the context."""
    return glucose_series(F.slice(steps, shape.context_len + 1, shape.horizon))


def glucose_series(steps: Column | str) -> Column:
    return F.transform(steps, lambda step: step[CHANNELS.index("glucose")])


def last_glucose(steps: Column | str) -> Column:
    return F.element_at(steps, -1)[CHANNELS.index("glucose")]


def last_steps(values: Column | str, n: int) -> Column:
    """Return the last ``n`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)


def all_finite(values: Column | str) -> Column:
    """Return false if the array is null or contains a null, NaN or infinity."""
    # NaN sorts above infinity, and array_contains returns null if it finds no match and the array contains a null.
    bounded_above = F.coalesce(F.array_max(values), F.lit(0.0)) < math.inf
    return F.coalesce(
        bounded_above & ~F.array_contains(values, F.lit(-math.inf).cast("float")),
        F.lit(False),
    )


def has_shape(matrix: Column | str, n_steps: Column | int, n_channels: int) -> Column:
    shape_matches = (F.size(matrix) == n_steps) & F.forall(
        matrix, lambda step: F.size(step) == n_channels
    )
    return F.coalesce(shape_matches, F.lit(False))


def collect_in_order(position: Column | str, value: Column | str) -> Column:
    """Aggregate a small group's values into an array ordered by ``position``, which must be unique in the group."""
    pair = F.struct(
        as_column(position).alias("position"), as_column(value).alias("value")
    )
    return F.sort_array(F.collect_list(pair))["value"]
