"""Patient cohort and insulin queries over the pump log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pumpcast.cluster import resolve_output_dir
from pumpcast.domain import InsulinAction, WindowShape
from pumpcast.operators import cohort
from pumpcast.operators.cleaning import to_readings
from pumpcast.operators.insulin import (
    carried_over_insulin,
    dose_timeline,
    state_at_forecast_time,
)
from pumpcast.operators.windows import number_log
from pumpcast.sources.catalog import read_log
from pumpcast.sources.tables import StoredTable


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient count and the min, max and mean number of glucose readings per patient."""
    return cohort.cohort_summary(readings_per_patient(spark, data_dir))


def readings_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count glucose readings per patient."""
    return cohort.readings_per_patient(_readings(spark, data_dir))


def readings_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None, bin_width: int = 250
) -> DataFrame:
    """Write the glucose reading count per patient and return a histogram of the counts."""
    counts_table = StoredTable(spark, resolve_output_dir(spark, output))
    counts_table.replace(readings_per_patient(spark, data_dir))
    return cohort.readings_distribution(counts_table.read(), bin_width)


def daily_dose_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize insulin deliveries and mean glucose per patient-day."""
    return cohort.daily_doses(_readings(spark, data_dir))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of glucose and dose sizes to detect outliers before scaling."""
    return cohort.channel_percentiles(_readings(spark, data_dir))


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many patients and patient-days have glucose data in each month."""
    return cohort.active_patients(_readings(spark, data_dir))


def patient_timeline(
    spark: SparkSession, data_dir: str, insulin: InsulinAction = InsulinAction()
) -> DataFrame:
    """Return each patient-day's glucose with dose markers and insulin on board, ready for plotting."""
    return number_log(
        read_log(spark, data_dir), partial(dose_timeline, insulin=insulin)
    )


def iob_at_forecast_time(
    spark: SparkSession, data_dir: str, shape: WindowShape = WindowShape(60)
) -> DataFrame:
    """Return each five-hour window's insulin on board at forecast time and the next hour's mean glucose."""
    return number_log(
        read_log(spark, data_dir), partial(state_at_forecast_time, shape=shape)
    )


def iob_carryover(
    spark: SparkSession, data_dir: str, shape: WindowShape = WindowShape(30)
) -> DataFrame:
    """Compare each 2.5-hour window's insulin on board with and without the doses that precede the window."""
    return carried_over_insulin(read_log(spark, data_dir), shape)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_readings(read_log(spark, data_dir))
