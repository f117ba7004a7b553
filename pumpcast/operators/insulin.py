"""Compute insulin on board (IOB), the insulin still active from meal and correction boluses, for numbered readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint
from pumpcast.domain import DAY_KEY, WINDOW_KEY, InsulinAction, WindowShape
from pumpcast.functions.arrays import collect_in_order, last_steps
from pumpcast.functions.insulin import active_insulin, active_fraction, bolus_units
from pumpcast.operators.joins import null_safe_join
from pumpcast.operators.windows import assign_windows, is_window, number_log

CHUNK_ROWS = 1024


def insulin_on_board(
    numbered: DataFrame,
    insulin: InsulinAction = InsulinAction(),
    keys: Sequence[str] = DAY_KEY,
    position_col: str = "reading_no",
) -> DataFrame:
    """Add ``iob`` to every row, starting from zero in each group of ``keys``.

    ``position_col`` must be consecutive within a group. Groups are processed in overlapping chunks, each including
    the preceding rows whose doses are still active, so that a skewed day is distributed across tasks.
    """
    chunk_size = max(CHUNK_ROWS, insulin.steps)
    first_chunk = F.floor(F.col(position_col) / chunk_size)
    last_chunk = F.floor((F.col(position_col) + insulin.steps - 1) / chunk_size)
    chunks = numbered.withColumn(
        "_stretch", F.explode(F.sequence(first_chunk, last_chunk))
    )
    offset = F.col(position_col) - F.col("_stretch") * chunk_size
    window_spec = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(position_col)
        .rowsBetween(1 - insulin.steps, 0)
    )
    # Decay is linear in dose age, so the weighted sum can be derived from two rolling sums.
    units = F.sum(bolus_units()).over(window_spec)
    age_weighted_units = offset * units - F.sum(bolus_units() * offset).over(
        window_spec
    )
    iob = units - age_weighted_units * insulin.interval_minutes / insulin.action_minutes
    return chunks.withColumn("iob", iob).filter(offset >= 0).drop("_stretch")


def dose_timeline(
    numbered: DataFrame, insulin: InsulinAction = InsulinAction()
) -> DataFrame:
    """Return each reading with its glucose, a flag per dose type and IOB from that day's doses."""
    dose_flags = [
        (F.col(dose) > 0).alias(f"has_{dose}") for dose in ("basal", "meal", "bolus")
    ]
    return insulin_on_board(numbered, insulin).select(
        *DAY_KEY, "reading_no", "ts", "glucose", *dose_flags, "iob"
    )


def state_at_forecast_time(
    numbered: DataFrame, shape: WindowShape, insulin: InsulinAction = InsulinAction()
) -> DataFrame:
    """Return the timestamp, glucose and IOB at each window's last context step, plus its mean target glucose."""
    age = shape.context_len - 1 - F.col("step_no")
    blocks = (
        assign_windows(numbered, shape)
        .groupBy(*WINDOW_KEY)
        .agg(
            is_window(shape).alias("is_window"),
            F.max(F.when(age == 0, F.col("ts"))).alias("forecast_ts"),
            F.max(F.when(age == 0, F.col("glucose"))).alias("glucose"),
            F.sum(bolus_units() * active_fraction(age, insulin)).alias("iob"),
            F.avg(F.when(age < 0, F.col("glucose"))).alias("next_hour_glucose"),
        )
    )
    return blocks.filter("is_window").drop("is_window")


def carried_over_insulin(
    log: DataFrame, shape: WindowShape, insulin: InsulinAction = InsulinAction()
) -> DataFrame:
    """Compute each window's IOB at forecast time, both from its own doses and from the patient's full history.

    Only doses shortly before a window contribute to the difference. To avoid sorting the full history, each block's
    trailing doses are carried forward to the next block, and each day's trailing doses to the following days.
    """
    lookback_steps = max(insulin.steps - shape.context_len, 1)
    if lookback_steps > shape.length:
        raise ValueError(
            f"insulin that acts for {insulin.steps} readings outlasts a whole block of {shape}"
        )
    age = shape.context_len - 1 - F.col("step_no")

    def aggregate_blocks(numbered: DataFrame) -> DataFrame:
        return (
            assign_windows(numbered, shape)
            .groupBy(*WINDOW_KEY)
            .agg(
                is_window(shape).alias("is_window"),
                (F.count("*") == shape.length).alias("is_full"),
                F.sum(bolus_units() * active_fraction(age, insulin)).alias(
                    "iob_in_window"
                ),
                last_steps(
                    collect_in_order("step_no", bolus_units()), lookback_steps
                ).alias("doses"),
            )
        )

    blocks = checkpoint(number_log(log, aggregate_blocks))
    same_day_doses = blocks.select(
        *DAY_KEY, (F.col("window_no") + 1).alias("window_no"), "doses"
    )
    prior_doses = same_day_doses.unionByName(
        _lookback_doses_by_day(blocks, lookback_steps)
    )
    windows = null_safe_join(
        blocks.filter("is_window").drop("doses"), prior_doses, WINDOW_KEY
    )
    prior_iob = active_insulin("doses", insulin, last_age=shape.context_len)
    return windows.select(
        *WINDOW_KEY,
        "iob_in_window",
        (F.col("iob_in_window") + prior_iob).alias("iob_with_history"),
    )


def _lookback_doses_by_day(blocks: DataFrame, lookback_steps: int) -> DataFrame:
    """Return the ``lookback_steps`` doses before each day's first block. They span at most that many logged days."""
    last_full_doses = F.max_by("doses", F.when(F.col("is_full"), F.col("window_no")))
    partial_doses = F.max(F.when(~F.col("is_full"), F.col("doses")))
    trailing_doses = blocks.groupBy(*DAY_KEY).agg(
        F.flatten(F.array_compact(F.array(last_full_doses, partial_doses))).alias(
            "doses"
        )
    )
    # Partitions stay small: each patient has one row per calendar day, regardless of reading count.
    window_spec = (
        Window.partitionBy("ptid").orderBy("log_date").rowsBetween(-lookback_steps, -1)
    )
    history = trailing_doses.withColumn(
        "doses", F.flatten(F.collect_list("doses").over(window_spec))
    )
    return history.select(
        *DAY_KEY,
        F.lit(0).alias("window_no"),
        last_steps("doses", lookback_steps).alias("doses"),
    )
