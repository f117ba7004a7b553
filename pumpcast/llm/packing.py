"""Sequence packing: fit document pieces into as few fixed-length sequences as possible, without splitting them.

Spark computes a histogram of piece lengths, whose size is bounded by the sequence length, and ``patterns`` plans the
layouts from it. Spark then assigns row numbers within each length and maps each row number to a slot in a sequence.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint, get_shuffle_partitions
from pumpcast.llm.patterns import Layout, plan_layouts

_SLOT_COLUMNS = (
    "place_length",
    "first_number",
    "n_places",
    "first_sequence",
    "copies",
    "first_offset",
)
_SMALL_PIECE_COUNT = 100


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and ``offset``, leaving no gaps between pieces in a sequence.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Duplicate rows each get their own slot. Rows whose length is
    null, below 1 or above ``capacity`` get nulls. The input is checkpointed once and then shuffled once.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("bigint")
    )
    # Checkpoint the row ids so they are stable across task retries. Salting on them spreads even identical rows.
    df = checkpoint(
        pieces.select(
            F.struct("*").alias("row"),
            length.alias("length"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    histogram = dict(df.groupBy("length").count().collect())
    slots = _build_slot_table(
        plan_layouts({length: n for length, n in histogram.items() if length}, capacity)
    )

    slot_idx = F.col("number") - F.col("first_number")
    join_condition = (
        (F.col("length") == F.col("place_length"))
        & (slot_idx >= 0)
        & (slot_idx < F.col("n_places"))
    )
    joined_df = _number_by_length(df, histogram).join(
        F.broadcast(spark.createDataFrame(slots)), join_condition, "left"
    )
    return joined_df.select(
        "row.*",
        F.expr("first_sequence + (number - first_number) div copies").alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot_idx % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and concatenated ``ids`` in offset order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Map each length's consecutive row number ranges to slots. The table size is bounded by the capacity alone."""
    rows = []
    next_row_number = Counter()
    sequence_id = 0
    for contents, repeats in layouts:
        offset = 0
        for length, copies in contents:
            rows.append(
                (
                    length,
                    next_row_number[length],
                    copies * repeats,
                    sequence_id,
                    copies,
                    offset,
                )
            )
            next_row_number[length] += copies * repeats
            offset += length * copies
        sequence_id += repeats
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )


def _number_by_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add 0-based row numbers per length, salting frequent lengths into buckets of at most half a shuffle partition."""
    spark = df.sparkSession
    bucket_size = max(
        _SMALL_PIECE_COUNT,
        sum(histogram.values()) // (2 * get_shuffle_partitions(spark)),
    )
    bucket_counts = {
        "length": list(histogram),
        "parts": [-(-n // bucket_size) for n in histogram.values()],
    }
    buckets = spark.createDataFrame(
        pa.table(bucket_counts, pa.schema(dict.fromkeys(bucket_counts, pa.int64())))
    )
    salted_df = df.join(F.broadcast(buckets), "length").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts"))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    # Small enough to broadcast: at most one row per length plus two per shuffle partition.
    offsets = (
        salted_df.groupBy("length", "part")
        .count()
        .select("length", "part", bucket_offset.alias("before"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("row.doc_id", "row.piece", "id")
    )
    return salted_df.join(F.broadcast(offsets), ["length", "part"]).withColumn(
        "number", F.col("before") + row_num - 1
    )
