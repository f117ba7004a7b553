"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpcast.cluster import get_shuffle_partitions
from pumpcast.operators.joins import null_safe_join
from pumpcast.sources.literals import create_dataframe

# Groups at or below this row count are never split across tasks.
SMALL_GROUP_SETTING = "spark.pumpcast.smallGroupRows"
SMALL_GROUP_ROWS = 100_000

# Target number of rows sorted per task, regardless of table size.
TASK_ROWS_SETTING = "spark.pumpcast.taskRows"
TASK_ROWS = 500_000

_MAX_HOT_GROUPS = 50_000


@dataclass(frozen=True)
class HotKeyStats:
    """A table's hot keys and the total row count of its remaining keys."""

    hot: list[dict]
    n_ordinary: int

    @property
    def n_hot(self) -> int:
        return sum(group["count"] for group in self.hot)


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def detect_hot_keys(
    key_counts: DataFrame, small_rows: int = SMALL_GROUP_ROWS
) -> HotKeyStats:
    """Detect hot keys from a per-key ``count`` and compute the number of salt buckets (``n_parts``) each needs.

    A key is hot if its count exceeds the small-group threshold and either the per-task row target or half an average
    shuffle partition. Only the largest are kept so that the keys can be broadcast; this does not affect query results.
    """
    spark = key_counts.sparkSession
    count = F.col("count")
    n_half_partitions = 2 * get_shuffle_partitions(spark)
    small_group_limit = int(spark.conf.get(SMALL_GROUP_SETTING, str(small_rows)))
    candidates = F.collect_list(
        F.when(
            count > small_group_limit,
            F.struct(count, *key_counts.drop("count").columns),
        )
    )
    n_rows, top_groups = key_counts.agg(
        F.sum(count), F.slice(F.sort_array(candidates, asc=False), 1, _MAX_HOT_GROUPS)
    ).first()
    threshold = min(get_rows_per_task(spark), (n_rows or 0) / n_half_partitions)
    hot_keys = [
        group.asDict() | {"n_parts": math.ceil(group["count"] / threshold)}
        for group in top_groups
        if group["count"] > threshold
    ]
    return HotKeyStats(
        hot_keys, (n_rows or 0) - sum(group["count"] for group in hot_keys)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a lookup table that is unique on ``join_key``, salting only if there are hot keys.

    Rows with a hot key are bucketed by a hash of ``salt_cols``, and the matching lookup row is replicated to each
    bucket. Keys are counted in ``source``, if given: an upstream DataFrame that is cheaper to scan than ``df``.
    """
    hot_keys = detect_hot_keys(
        (df if source is None else source).groupBy(join_key).count()
    ).hot
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    schema = StructType([df.schema[join_key]]).add("n_parts", "integer")
    bucket_counts = F.broadcast(
        create_dataframe(df.sparkSession, hot_keys, schema).toDF(join_key, "_n_parts")
    )
    n_buckets = F.coalesce("_n_parts", F.lit(1))
    salted_df = null_safe_join(df, bucket_counts, [join_key], "left").withColumn(
        "_part", F.pmod(F.hash(*salt_cols), n_buckets)
    )
    replicated_df = lookup_df.join(bucket_counts, join_key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted_df.drop("_n_parts")
        .join(replicated_df.drop("_n_parts"), [join_key, "_part"], how)
        .drop("_part")
    )
