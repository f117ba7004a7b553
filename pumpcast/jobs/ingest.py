"""Load export files into a typed log, and quarantine malformed lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pumpcast.sources.exports import parse_export, parse_exports, read_export_lines
from pumpcast.sources.tables import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    n_skipped: int
    n_quarantined: int
    n_accepted: int


def ingest_files(
    spark: SparkSession, path: str, output: str, header: str | None = None
) -> IngestReport:
    """Overwrite the typed log at ``output``, writing the accepted and quarantined partitions in a single pass.

    Columns are resolved by name from each file's header, unless ``header`` is provided for all files.
    """
    lines = read_export_lines(spark, path)
    input_metrics = Observation()
    parsed_metrics = Observation()
    parsed_df = (
        parse_export(lines.observe(input_metrics, F.count("*").alias("n")), header)
        if header
        else parse_exports(lines)
    )
    parsed_df = parsed_df.observe(
        parsed_metrics, F.count("*").alias("n"), F.count("reason").alias("n_bad")
    )
    StoredTable(spark, output, partition_by=["status"]).replace(with_status(parsed_df))
    n_records = parsed_metrics.get["n"]
    n_malformed = parsed_metrics.get["n_bad"]
    report = IngestReport(
        (input_metrics.get["n"] if header else lines.count()) - n_records,
        n_malformed,
        n_records - n_malformed,
    )
    logger.info("%s: %s", output, report)
    return report


def with_status(df: DataFrame) -> DataFrame:
    """Derive ``status`` ('accepted' or 'quarantined') from ``reason``. Only quarantined rows keep ``line_text``."""
    is_bad = F.isnotnull("reason")
    return df.withColumns(
        {
            "line_text": F.when(is_bad, F.col("line_text")),
            "status": F.when(is_bad, "quarantined").otherwise("accepted"),
        }
    )


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == "accepted").drop(
        "status", "reason", "line_text"
    )


def quarantined(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == "quarantined").select("line_text", "reason")


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    return accepted(StoredTable(spark, path).read())


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return quarantined(StoredTable(spark, path).read())
