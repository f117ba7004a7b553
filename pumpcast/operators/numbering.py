"""Assign exact row numbers within groups of any size.

``row_number`` sorts each group in a single task. That works for a typical patient-day, but not for a placeholder ID
shared by thousands of pumps or for an entire table. Such hot keys are sorted across multiple tasks instead.
In both cases the task count scales with the row count, so memory per task does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint, get_shuffle_partitions
from pumpcast.operators.hot_keys import (
    SMALL_GROUP_ROWS,
    HotKeyStats,
    detect_hot_keys,
    get_rows_per_task,
)
from pumpcast.operators.joins import broadcast_if_small, null_safe_join
from pumpcast.sources.literals import create_dataframe

_MAX_LISTED_KEYS = 100

Step = Callable[[DataFrame], DataFrame]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    transform: Step | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add 1-based bigint row numbers as ``output_col``, within ``keys`` by ascending ``order_cols``, nulls first.

    ``transform`` is a per-group operation to run after numbering. It is applied to regular and hot keys separately,
    so regular keys avoid a second shuffle. Pass ``sizes`` (``keys`` and ``count``) if group sizes are cheaper to get
    than by computing ``df``. Both are optimizations that affect only the query plan, not the result.
    """
    key_stats = detect_hot_keys(df.groupBy(*keys).count() if sizes is None else sizes)
    return number_split_rows(
        *split_by_hot_keys(df, keys, key_stats),
        key_stats,
        keys,
        order_cols,
        output_col,
        transform,
    )


def number_split_rows(
    regular_df: DataFrame,
    hot_df: DataFrame | None,
    key_stats: HotKeyStats,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    transform: Step | None = None,
    subgroup: Column | None = None,
) -> DataFrame:
    """Assign row numbers as in ``number_rows`` to data already split by ``split_by_hot_keys``.

    If ``transform`` operates within each ``subgroup``, hot-key rows are also repartitioned by it to bound task size.
    """
    transform = transform or (lambda df: df)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*order_cols))
        .cast("bigint")
    )
    numbered_df = transform(
        _repartition_by_row_count(regular_df, keys, key_stats.n_ordinary).withColumn(
            output_col, row_number
        )
    )
    if hot_df is None:
        return numbered_df
    hot_df = number_across_partitions(
        hot_df, keys, order_cols, output_col, key_stats.n_hot
    )
    return numbered_df.unionByName(
        transform(
            hot_df
            if subgroup is None
            else _repartition_by_row_count(hot_df, [*keys, subgroup], key_stats.n_hot)
        )
    )


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
    small_rows: int = SMALL_GROUP_ROWS,
) -> tuple[DataFrame, DataFrame | None]:
    """Detect hot keys from group sizes, then split ``df`` with ``split_by_hot_keys``."""
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    return split_by_hot_keys(df, keys, detect_hot_keys(sizes, small_rows))


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], key_stats: HotKeyStats
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot-key rows. The second result is None if there are no hot keys."""
    spark, hot_keys = df.sparkSession, key_stats.hot
    if not hot_keys:
        return df, None

    hot_keys_df = F.broadcast(
        create_dataframe(spark, hot_keys, df.select(*keys).schema)
    )
    leading_key_values = {group[keys[0]] for group in hot_keys} - {None}
    candidates = df
    if len(leading_key_values) <= _MAX_LISTED_KEYS:
        # Unlike the join, an IN filter on the leading key can be pushed down to the scan.
        candidates = df.filter(
            F.col(keys[0]).isin(leading_key_values) | F.isnull(keys[0])
        )
    return null_safe_join(df, hot_keys_df, keys, "left_anti"), null_safe_join(
        candidates, hot_keys_df, keys, "left_semi"
    )


def with_stable_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add unique IDs that are stable across task retries, regardless of input row order, without a shuffle."""
    sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
    return sorted_df.withColumn(output_col, F.monotonically_increasing_id())


def number_across_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    n_rows: int = 0,
) -> DataFrame:
    """Assign row numbers within very large groups. If ``keys`` is empty, the result is sorted by row number.

    Rows are evenly range-partitioned and sorted. A row's number is its position within its group in that partition
    plus the group's row count in earlier partitions. Partitions are checkpointed so task retries cannot change them.
    ``df`` is computed twice, first to sample the range boundaries. Pass ``n_rows``, if known, to bound partition size.
    """
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(n_rows / get_rows_per_task(df.sparkSession)),
    )
    # A unique tiebreaker lets large numbers of duplicate rows span multiple partitions.
    df_with_ids = with_stable_ids(df, "_tie_break")
    partitioned_df = checkpoint(
        df_with_ids.repartitionByRange(n_partitions, *keys, *order_cols, "_tie_break")
        .sortWithinPartitions(*keys, *order_cols)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    window_spec = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_n"), F.max("_id").alias("_last_id"))
        .select(
            *keys,
            "_slice",
            (F.sum("_n").over(window_spec) - F.col("_last_id")).alias("_shift"),
        )
    )
    df_with_offsets = null_safe_join(
        partitioned_df, broadcast_if_small(offsets), [*keys, "_slice"]
    )
    return df_with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` if ``n_rows`` exceeds the per-task row target.

    By default, Spark does not add shuffle partitions as the row count grows, and coalesces them by compressed size.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / get_rows_per_task(spark))
    return (
        df.repartition(max(n_partitions, spark.sparkContext.defaultParallelism), *keys)
        if n_partitions > 1
        else df
    )
