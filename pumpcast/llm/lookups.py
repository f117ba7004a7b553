"""Key-value lookup joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint, get_shuffle_partitions

# Maximum size in bytes of a lookup table to broadcast.
BROADCAST_THRESHOLD_KEY = "spark.pumpcast.maxLookupBytes"
DEFAULT_BROADCAST_BYTES = 2**24

_ROW_BYTES = 64
_SMALL_ROW_COUNT = 100


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def lookup_join(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    spread: Column,
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with the ``value`` of the ``lookup_df`` row whose ``key`` equals ``join_key``, or null.

    The lookup table must have unique keys. It is checkpointed and its size estimated, with ``extra_bytes`` giving the
    size of each row's variable-width fields. Small tables are broadcast; larger ones use ``salted_lookup_join``.
    """
    lookup_df = checkpoint(lookup_df)
    row_bytes = (
        F.lit(_ROW_BYTES)
        if extra_bytes is None
        else _ROW_BYTES + F.coalesce(extra_bytes, F.lit(0))
    )
    estimated_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    if estimated_bytes > _get_broadcast_threshold(df):
        return salted_lookup_join(df, join_key, lookup_df, output_col, spread)
    key_col = unique_column_name(df, "_key")
    value_col = unique_column_name(df, "_value")
    broadcast_df = F.broadcast(
        lookup_df.select(F.col("key").alias(key_col), F.col("value").alias(value_col))
    )
    return (
        df.join(broadcast_df, join_key == F.col(key_col), "left")
        .withColumn(output_col, F.col(value_col))
        .drop(key_col, value_col)
    )


def salted_lookup_join(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    spread: Column,
    only_least: bool = False,
) -> DataFrame:
    """Perform ``lookup_join`` as a salted left join. ``df`` is evaluated three times, twice only for its keys.

    Rows of a hot key (one that would fill more than half a shuffle partition) are salted by the hash of ``spread``
    into as many buckets as needed, and the matching lookup rows are replicated to each bucket. There are fewer hot
    keys than twice the number of partitions, so they can be broadcast. A key with multiple values yields one row per
    value. With ``only_least``, only the minimum value is kept, which reuses the join's shuffle.
    """
    key_col, value_col, n_salts_col, salt_col = (
        unique_column_name(df, f"_{name}") for name in ("key", "value", "parts", "part")
    )
    max_salts = 2 * get_shuffle_partitions(df.sparkSession)
    rows_per_salt = max(_SMALL_ROW_COUNT, df.count() // max_salts)
    hot_key_counts = (
        df.select(join_key.alias("key"))
        .groupBy("key")
        .count()
        .filter(F.col("count") > rows_per_salt)
    )
    hot_keys = F.broadcast(
        checkpoint(
            hot_key_counts.select(
                F.col("key").alias(key_col),
                F.ceil(F.col("count") / rows_per_salt).alias(n_salts_col),
            )
        )
    )

    replicated_df = lookup_df.join(
        hot_keys, F.col("key") == F.col(key_col), "left"
    ).select(
        F.col("key").alias(key_col),
        F.col("value").alias(value_col),
        F.explode(
            F.sequence(F.lit(0), F.coalesce(F.col(n_salts_col), F.lit(1)) - 1)
        ).alias(salt_col),
    )
    if only_least:
        is_min = (
            F.row_number().over(
                Window.partitionBy(key_col, salt_col).orderBy(value_col)
            )
            == 1
        )
        replicated_df = (
            replicated_df.withColumn("is_least", is_min)
            .filter("is_least")
            .drop("is_least")
        )
    # Null keys never match, so they can be distributed across all salt buckets.
    salt = F.pmod(
        F.xxhash64(spread),
        F.coalesce(F.col(n_salts_col), F.when(join_key.isNull(), max_salts), F.lit(1)),
    )
    return (
        df.join(hot_keys, join_key == F.col(key_col), "left")
        .drop(key_col)
        .join(
            replicated_df,
            (join_key == F.col(key_col)) & (salt == F.col(salt_col)),
            "left",
        )
        .withColumn(output_col, F.col(value_col))
        .drop(key_col, value_col, n_salts_col, salt_col)
    )


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Each key sets one bit in a Bloom filter sized to fit the broadcast threshold. The false positive rate grows with
    the number of keys: about 6% for a million keys at the default size.
    """
    n_words = max(1, _get_broadcast_threshold(df) // _ROW_BYTES)
    key_hash = F.xxhash64("key")
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col(word_col)) & (bit_mask.bitwiseAND(F.col(bits_col)) != 0),
        "left_semi",
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
