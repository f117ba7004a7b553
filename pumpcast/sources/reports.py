"""Read and write job summary reports, stored in ``<output_dir>/report``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pumpcast.sources.tables import StoredTable

logger = logging.getLogger(__name__)


def store_report(report: DataFrame, output_dir: str) -> None:
    """Overwrite and log the job report. It is collected to the driver, so keep it small, e.g. one row per split."""
    table = report.toArrow()
    StoredTable(report.sparkSession, f"{output_dir}/report").replace(table)
    logger.info("%s: %s", output_dir, table.to_pylist())


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    return StoredTable(spark, f"{output_dir}/report").read()
