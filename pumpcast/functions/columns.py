"""General helpers for building expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not inline it into downstream filters and projections."""
    return F.explode(F.array(value))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Null yields null; NaN yields false, as Spark sorts it above infinity."""
    return F.abs(value) < math.inf


def is_one_of(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for integers in a single JVM call, regardless of the number of values."""
    in_list = ", ".join(map(str, sorted(values)))
    return F.expr(f"{column} in ({in_list})") if in_list else F.lit(False)
