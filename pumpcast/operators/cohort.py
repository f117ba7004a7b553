"""Summary statistics for a cohort's readings. All use partial aggregation, so a patient may have any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.domain import CHANNELS, DAY_KEY, DOSES
from pumpcast.functions.timestamps import calendar_month
from pumpcast.operators.quantiles import estimate_percentiles

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8 percent.
_SKETCH_LG_K = 14


def readings_per_patient(readings_df: DataFrame) -> DataFrame:
    """Count non-null glucose readings per patient, omitting patients with none."""
    return (
        readings_df.filter(F.isnotnull("glucose"))
        .groupBy("ptid")
        .agg(F.count("*").alias("n_readings"))
    )


def cohort_summary(patient_counts_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``readings_per_patient`` into a single summary row."""
    return patient_counts_df.agg(
        F.count("*").alias("n_patients"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).alias("n_readings"),
        F.min("n_readings").alias("min_readings"),
        F.max("n_readings").alias("max_readings"),
        F.avg("n_readings").alias("mean_readings"),
    )


def readings_distribution(
    patient_counts_df: DataFrame, bin_width: int = 250
) -> DataFrame:
    """Build a histogram of the ``readings_per_patient`` counts, omitting empty bins."""
    if bin_width < 1:
        raise ValueError(f"bin width must be positive, not {bin_width}")
    bin_start = (F.col("n_readings") - F.col("n_readings") % bin_width).alias(
        "bin_start"
    )
    agg_exprs = F.count("*").alias("n_patients"), F.sum("n_readings").alias(
        "n_readings"
    )
    return patient_counts_df.groupBy(bin_start).agg(*agg_exprs)


def daily_doses(readings_df: DataFrame) -> DataFrame:
    """Aggregate by patient-day: reading count, mean glucose, and total units and deliveries of each dose type."""
    return readings_df.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n_readings"),
        F.avg("glucose").alias("mean_glucose"),
        *(F.sum(dose).alias(f"{dose}_units") for dose in DOSES),
        *(F.count_if(F.col(dose) > 0).alias(f"n_{dose}") for dose in DOSES),
    )


def channel_percentiles(
    readings_df: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate monthly percentiles of glucose and of delivered (positive) doses."""
    delivered_doses = [
        F.when(F.col(dose) > 0, F.col(dose)).alias(dose) for dose in DOSES
    ]
    monthly_df = readings_df.select(
        calendar_month("log_date").alias("log_month"), "glucose", *delivered_doses
    )
    unpivoted_df = monthly_df.unpivot("log_month", list(CHANNELS), "channel", "value")
    return estimate_percentiles(
        unpivoted_df, ["log_month", "channel"], "value", percentiles
    )


def active_patients(readings_df: DataFrame) -> DataFrame:
    """Return the exact glucose reading count and approximate distinct patients and patient-days per month."""

    def approx_count_distinct(*columns: str) -> Column:
        sketch = F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_LG_K)
        # Union the sketch with itself, because the estimate from an unmerged sketch depends on row order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        readings_df.filter(F.isnotnull("glucose"))
        .groupBy(calendar_month("log_date").alias("log_month"))
        .agg(
            F.count("*").alias("n_readings"),
            approx_count_distinct("ptid").alias("n_patients"),
            approx_count_distinct(*DAY_KEY).alias("n_patient_days"),
        )
    )
