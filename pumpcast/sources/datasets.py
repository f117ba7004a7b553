"""Read and write window datasets, partitioned by context length and split."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.sources.tables import StoredTable


def dataset_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, partition_by=("context_len", "split_name"))


def write_dataset(windows: DataFrame, path: str, notes: Mapping | None = None) -> None:
    """Overwrite the dataset at ``path``. A failed write leaves the previous dataset intact."""
    dataset_table(windows.sparkSession, path).replace(windows, notes)


def read_dataset(
    spark: SparkSession,
    path: str,
    split: str | None = None,
    context_len: int | None = None,
) -> DataFrame:
    """Read a dataset, pruning partitions by ``split`` and ``context_len`` if given."""
    return select_windows(dataset_table(spark, path).read(), split, context_len)


def select_windows(
    windows: DataFrame, split: str | None = None, context_len: int | None = None
) -> DataFrame:
    if split is not None:
        windows = windows.filter(F.col("split_name") == split)
    if context_len is not None:
        windows = windows.filter(F.col("context_len") == context_len)
    return windows
