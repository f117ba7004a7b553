"""Read and write forecasts as JSON Lines, one object per row with the predictions in ``predicted_cgm``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.sources.tables import StoredTable


def write_forecasts(
    forecasts: DataFrame, path: str, load_id: str | None = None
) -> None:
    """Overwrite the forecasts at ``path``, or append idempotently if ``load_id`` is given.

    Rows without a forecast keep their ``error`` and go to the ``outcome=refused`` partition instead of ``answered``.
    """
    table = _forecast_table(forecasts.sparkSession, path)
    df = forecasts.withColumn(
        "outcome", F.when(F.isnull("predicted_cgm"), "refused").otherwise("answered")
    )
    if load_id is None:
        table.replace(df)
    else:
        table.append(df, load_id)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows from both the ``answered`` and ``refused`` partitions."""
    return _forecast_table(spark, path).read().drop("outcome")


def _forecast_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, partition_by=["outcome"], file_format="json")
