"""Pump log ingestion and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pumpcast.cluster import resolve_output_dir
from pumpcast.domain import CHANNELS
from pumpcast.jobs.ingest import ingest_files, read_ingested, read_quarantine
from pumpcast.operators import cleaning
from pumpcast.sources.catalog import read_log, read_table, repartition_if_needed
from pumpcast.sources.exports import (
    EXPORT_HEADER,
    infer_column_types,
    restore_export_files,
)
from pumpcast.sources.tables import StoredTable


def ingest_device_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived export files into a typed log, quarantining malformed lines."""
    return read_ingested(spark, _ingest(spark, data_dir, output))


def quarantined_export_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the export lines quarantined during ingestion, each with its first invalid field."""
    return read_quarantine(spark, _ingest(spark, data_dir, output))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per export file, showing where non-numeric values would force a string type."""
    return infer_column_types(read_table(spark, data_dir, "export_lines"))


def bronze_cleanse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep: Sequence[str] = cleaning.FORECAST_COLUMNS,
    required: Sequence[str] = cleaning.REQUIRED_COLUMNS,
) -> DataFrame:
    """Write the log to a bronze table, dropping unused columns and rows missing a patient ID, timestamp or glucose."""
    bronze_table = StoredTable(spark, resolve_output_dir(spark, output))
    bronze_table.replace(cleaning.cleanse(read_log(spark, data_dir), keep, required))
    return bronze_table.read()


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's log rows with a valid timestamp, and the invalid rows by reason."""
    return cleaning.audit_timestamps(read_log(spark, data_dir))


def count_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all log rows and those with a valid timestamp."""
    return cleaning.count_valid_rows(read_log(spark, data_dir))


def preview_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the earliest readings in the log, which can also reveal pump clock resets."""
    return cleaning.preview(
        cleaning.to_readings(read_log(spark, data_dir)),
        ["ts", "recid", "ptid", *CHANNELS],
        n,
    )


def export_ordered_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all readings, numbered by patient and timestamp, to files whose names sort in the same order."""
    export_table = StoredTable(spark, resolve_output_dir(spark, output))
    export_table.replace(
        cleaning.order_readings(
            cleaning.to_readings(
                repartition_if_needed(read_log(spark, data_dir), "recid")
            )
        )
    )
    return export_table.read()


def _ingest(spark: SparkSession, data_dir: str, output: str | None) -> str:
    output = resolve_output_dir(spark, output)
    files = restore_export_files(
        read_table(spark, data_dir, "export_lines"), f"{output}/files"
    )
    ingest_files(spark, files, f"{output}/log", EXPORT_HEADER)
    return f"{output}/log"
