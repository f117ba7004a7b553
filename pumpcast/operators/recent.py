"""Each patient's most recent readings, stored as one bounded-size row that supports incremental merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.domain import CHANNELS
from pumpcast.functions.arrays import last_steps
from pumpcast.operators.cleaning import reading_order


def recent_readings(readings: DataFrame, depth: int) -> DataFrame:
    """Collect the last ``depth`` readings per ``ptid`` into ``recent``, oldest first, across days and gaps.

    Spark also applies the rank limit before the shuffle, so each input partition shuffles at most ``depth``
    rows per patient, regardless of skew.
    """
    order_cols = reading_order(readings)
    newest_first = Window.partitionBy("ptid").orderBy(
        [F.desc(name) for name in order_cols]
    )
    latest_readings = readings.withColumn(
        "age", F.row_number().over(newest_first)
    ).filter(F.col("age") <= depth)
    reading = F.struct(*order_cols, F.array(*CHANNELS).alias("step"))
    return latest_readings.groupBy("ptid").agg(
        F.sort_array(F.collect_list(reading)).alias("recent")
    )


def merge_recent(first: Column | str, second: Column | str, depth: int) -> Column:
    """Merge two ``recent`` arrays, either of which may be null, and keep the last ``depth`` readings."""
    return last_steps(
        F.sort_array(F.flatten(F.array_compact(F.array(first, second)))), depth
    )


def latest_contexts(patients: DataFrame, context_len: int) -> DataFrame:
    """Add ``last_ts`` and either the context ``x`` or an ``error`` ('too_short' or 'missing_glucose')."""
    steps = last_steps("recent.step", context_len)
    has_null_glucose = F.exists(
        steps, lambda step: step[CHANNELS.index("glucose")].isNull()
    )
    error = F.when(F.size("recent") < context_len, "too_short").when(
        has_null_glucose, "missing_glucose"
    )
    validated = patients.withColumns(
        {"last_ts": F.element_at("recent.ts", -1), "error": error}
    )
    return validated.withColumn("x", F.when(F.isnull("error"), steps))
