"""Insulin-on-board expressions. Meal and correction boluses are included, even if negative; basal is excluded."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpcast.arrow import to_list_array
from pumpcast.domain import CHANNELS, InsulinAction
from pumpcast.functions.columns import as_column


def bolus_units() -> Column:
    """Return the total bolus dose (meal plus correction) of a reading."""
    return F.col("meal") + F.col("bolus")


def bolus_series(steps: Column | str) -> Column:
    """Return the total bolus dose at every step of a context matrix."""
    return F.transform(
        steps, lambda step: step[CHANNELS.index("meal")] + step[CHANNELS.index("bolus")]
    )


def active_fraction(age: Column, insulin: InsulinAction) -> Column:
    """Return the fraction of a dose active after ``age`` readings; 0 before delivery and after the action time."""
    return F.when(age.between(0, insulin.steps - 1), insulin.remaining(age)).otherwise(
        0.0
    )


def active_insulin(
    doses: Column | str, insulin: InsulinAction, last_age: int = 0
) -> Column:
    """Sum the active insulin from an array of consecutive doses, the last delivered ``last_age`` readings ago."""
    active_units = F.transform(
        F.reverse(as_column(doses)),
        lambda dose, lag: dose * active_fraction(lag + last_age, insulin),
    )
    return F.aggregate(active_units, F.lit(0.0), lambda acc, units: acc + units)


def insulin_series(steps: Column | str, insulin: InsulinAction) -> Column:
    """Return insulin on board at every step of a context matrix, as an array.

    This is a convolution, which Spark can only express as nested lambdas that are interpreted and many times
    slower. An Arrow UDF is used instead, and only the doses are transferred rather than the whole matrix.
    """

    @F.arrow_udf("array<double>")
    def compute_iob(doses: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(doses).fill_null(0).to_numpy()
        iob = insulin.on_board(doses.flatten().to_numpy(zero_copy_only=False), lengths)
        return to_list_array(iob, lengths, doses.is_null())

    return compute_iob(bolus_series(steps))
