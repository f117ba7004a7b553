"""Quality metrics for count-based windowing: data loss and sampling regularity of the valid windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint
from pumpcast.domain import CONTEXT_LENGTHS, DAY_KEY, HORIZON, WINDOW_KEY, WindowShape
from pumpcast.functions.timestamps import seconds_between
from pumpcast.operators.windows import assign_windows, is_window, number_log


def measure_time_gaps(numbered: DataFrame, shape: WindowShape) -> DataFrame:
    """Return each window's time span, min and max gap between consecutive readings, and count of zero gaps."""
    previous_ts = F.lag("ts").over(Window.partitionBy(*WINDOW_KEY).orderBy("step_no"))
    gaps = assign_windows(numbered, shape).withColumn(
        "gap", seconds_between(previous_ts, "ts")
    )
    blocks = gaps.groupBy(*WINDOW_KEY).agg(
        is_window(shape).alias("is_window"),
        F.sum("gap").alias("span_seconds"),
        F.min("gap").alias("min_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
        F.count_if(F.col("gap") == 0).alias("n_same_time"),
    )
    return blocks.filter("is_window").drop("is_window")


def measure_yield(
    log: DataFrame,
    context_lengths: Sequence[int] = CONTEXT_LENGTHS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Count windows, full blocks dropped for null glucose, and leftover readings per patient and context length."""
    window_len = F.col("context_len") + horizon

    def count_blocks(numbered: DataFrame) -> DataFrame:
        per_length = numbered.withColumn(
            "context_len", F.explode(F.lit(list(context_lengths)))
        )
        block_no = F.floor((F.col("reading_no") - 1) / window_len).alias("block_no")
        return per_length.groupBy(*DAY_KEY, "context_len", block_no).agg(
            F.count("*").alias("n_steps"), F.count("glucose").alias("n_glucose")
        )

    is_full = F.col("n_steps") == window_len
    patient_counts = checkpoint(
        number_log(log, count_blocks)
        .groupBy("ptid", "context_len")
        .agg(
            F.sum("n_steps").alias("n_readings"),
            F.count_if(F.col("n_glucose") == window_len).alias("n_windows"),
            F.count_if(is_full & (F.col("n_glucose") < window_len)).alias("n_voided"),
            F.sum(F.when(is_full, 0).otherwise(F.col("n_steps"))).alias("n_leftover"),
        )
    )
    totals_by_length = patient_counts.groupBy("context_len").agg(
        F.sum("n_windows").alias("n_all")
    )
    return patient_counts.join(F.broadcast(totals_by_length), "context_len").select(
        *patient_counts.columns,
        F.try_divide("n_windows", "n_all").alias("window_share"),
    )
