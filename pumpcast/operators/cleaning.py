"""Clean raw log rows and convert them to readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.domain import CHANNELS, DOSES
from pumpcast.functions.columns import prevent_inlining
from pumpcast.functions.timestamps import (
    calendar_day,
    has_device_time_shape,
    parse_device_time,
)
from pumpcast.operators.numbering import number_across_partitions

# Maps each channel to its source column in the log.
LOG_COLUMNS = {
    "glucose": "cgmval",
    "basal": "basaldelivprev",
    "meal": "mealbolus",
    "bolus": "bolusdelivprev",
}
FORECAST_COLUMNS = ("ptid", "devicedttm", *LOG_COLUMNS.values())
REQUIRED_COLUMNS = ("ptid", "devicedttm", "cgmval")


def cleanse(
    log_df: DataFrame,
    keep: Sequence[str] = FORECAST_COLUMNS,
    required_cols: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Drop rows with a null in any required column and select the ``keep`` columns.

    Not used to build datasets, because dropping a reading would shift all subsequent windows.
    """
    for name in required_cols:
        log_df = log_df.filter(F.isnotnull(name))
    return log_df.select(*keep)


def filter_timestamp_text(log_df: DataFrame, column: str = "devicedttm") -> DataFrame:
    """Keep rows whose timestamp string matches the expected format, without checking calendar validity."""
    return log_df.filter(has_device_time_shape(column))


def with_device_time(log_df: DataFrame) -> DataFrame:
    """Add the parsed timestamp column ``ts``, which is null for invalid timestamps."""
    return log_df.withColumn("ts", prevent_inlining(parse_device_time("devicedttm")))


def fill_missing_doses(df: DataFrame, dose_cols: Sequence[str] = DOSES) -> DataFrame:
    """Cast doses to double and fill nulls with 0, as pumps log "no dose" either way. Glucose is never imputed."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).try_cast("double"), F.lit(0.0))
            for name in dose_cols
        }
    )


def as_readings(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project a log that already has ``ts`` to the readings schema, plus the ``keep`` columns."""
    channels = [
        F.col(source).try_cast("double").alias(name)
        for name, source in LOG_COLUMNS.items()
    ]
    return fill_missing_doses(
        parsed_df.select(
            *keep, "ptid", "ts", calendar_day("ts").alias("log_date"), *channels
        )
    )


def to_readings(log_df: DataFrame) -> DataFrame:
    """Return ``recid`` (if present), ``ptid``, ``ts``, ``log_date`` and the channels for rows with a valid timestamp.

    Duplicates are retained, as are rows with a null patient ID, which are treated as a single patient.
    """
    return as_readings(
        with_device_time(log_df).filter("ts is not null"),
        ["recid"] if "recid" in log_df.columns else [],
    )


def reading_order(readings_df: DataFrame) -> list[str]:
    """Return chronological sort keys. Without ``recid``, channel values break ties so only duplicates remain tied."""
    return ["ts", "recid"] if "recid" in readings_df.columns else ["ts", *CHANNELS]


def order_readings(readings_df: DataFrame) -> DataFrame:
    """Sort by patient and timestamp, and add a global 1-based ``row_no``."""
    numbered_df = number_across_partitions(
        readings_df, [], ["ptid", *reading_order(readings_df)], "row_no"
    )
    return numbered_df.select("row_no", *readings_df.columns)


def preview(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of ``columns``, sorted so that the result is deterministic."""
    return df.select(*columns).orderBy(*columns).limit(n)


def audit_timestamps(log_df: DataFrame, by: Sequence[str] = ("ptid",)) -> DataFrame:
    """Count null, malformed, impossible and valid timestamps per group, and report the range of the valid ones."""
    # Only the few rows that failed to parse repeat the format check.
    is_well_formed_if_unparsed = F.when(
        F.isnull("ts"), has_device_time_shape("devicedttm")
    )
    return (
        with_device_time(log_df)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("devicedttm")).alias("n_null"),
            F.count_if(~is_well_formed_if_unparsed).alias("n_wrong_shape"),
            F.count_if(is_well_formed_if_unparsed).alias("n_impossible"),
            F.count("ts").alias("n_valid"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def count_valid_rows(log_df: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the number of rows with a valid timestamp."""
    return audit_timestamps(log_df, by=()).select("n_rows", "n_valid")
