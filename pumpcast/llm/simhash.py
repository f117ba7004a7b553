"""Near-duplicate detection with 64-bit SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances to any third one
(a pivot) differ by at most ``d``. Each task tabulates its fingerprints' distances to the pivots, prunes the pairs
whose distances to some pivot differ by more than ``d``, and verifies the remaining candidates.

Pivot tables prune candidate pairs but cannot partition them across tasks, as one pivot rules out less than half.
Fingerprints are instead partitioned by bit blocks. Near duplicates must share some blocks, so no edge is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pumpcast.cluster import checkpoint, ship_package, get_shuffle_partitions
from pumpcast.llm.components import connected_components
from pumpcast.llm.lookups import lookup_join, unique_column_name
from pumpcast.llm.texts import Words, as_bytes, chunk_by_bytes, concat_ranges

_HASH_SEED = 42
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_TARGET_BUCKET_SIZE = 128
_MAX_PARTS, _MAX_DEPTH = 16, 4
_PAIR_BATCH_SIZE = 2**19
_LINKS_PER_TASK = 500_000
_EDGE_SCHEMA = "a bigint, b bigint"


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text after lowercasing ASCII letters.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles. A text shorter than
    ``shingle_words`` is a single shingle. A text that is null or has no words gets the fingerprint zero.
    """
    fingerprints = []
    for chunk in chunk_by_bytes(texts):
        words = Words([text.lower() for text in as_bytes(chunk)])
        n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        lengths = np.repeat(np.minimum(words.counts, shingle_words), n_shingles)
        shingles = words.phrases(concat_ranges(words.first[:-1], n_shingles), lengths)
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(lengths)
        )
        bin_offsets = np.repeat(256 * np.arange(len(chunk)), n_shingles)
        bit_counts = np.hstack(
            [
                np.bincount(bin_offsets + byte, minlength=256 * len(chunk)).reshape(
                    -1, 256
                )
                @ _BYTE_BITS
                for byte in hashes.view(np.uint8).reshape(-1, 8).T
            ]
        )
        fingerprints.append(
            np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
                "<i8"
            )
        )
    return np.concatenate(fingerprints)


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the bigint ``fingerprint`` of ``text``, and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest id in the
    connected component. Duplicate rows are preserved. A row with a null id has no edges and a null component.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts, shingle_words))

    fingerprints = docs.select(
        F.col("doc_id").cast("bigint"), fingerprint_udf("text").alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component, the one with the smallest ``doc_id``. All rows with a null id are kept."""
    components = near_duplicate_classes(docs, shingle_words, max_distance).filter(
        F.col("doc_id").isNotNull()
    )
    n_canonical = F.count_if(F.col("doc_id") == F.col("component_id"))
    id_counts = components.groupBy(F.col("doc_id").alias("key")).agg(
        n_canonical.alias("value"), F.count("*").alias("n_rows")
    )
    duplicate_ids = checkpoint(
        id_counts.filter((F.col("value") == 0) | (F.col("n_rows") > 1)).drop("n_rows")
    )
    marker_col = unique_column_name(docs, "_leading")
    marked = lookup_join(
        docs, F.col("doc_id"), duplicate_ids, marker_col, spread=F.col("text")
    )
    unique_docs = marked.filter(F.col(marker_col).isNull()).drop(marker_col)
    if duplicate_ids.filter(F.col("value") > 0).count() == 0:
        return unique_docs
    # Shuffle the text only for ids that occur in multiple rows.
    repeated_id_docs = marked.filter(F.col(marker_col) > 0).drop(marker_col)
    candidates = repeated_id_docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct("*").alias("row"),
    )
    return unique_docs.union(
        candidates.groupBy("doc_id")
        .agg(F.max_by("row", "text").alias("row"))
        .select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    n_pivots: int = 32,
    part_rows: int = 2048,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are deduplicated first. A bucket skewed by many near duplicates is re-bucketed on the bits
    in which they differ. If it still exceeds ``part_rows``, it is split into parts that are compared pairwise. Each
    task emits a spanning forest rather than every edge it finds. ``n_pivots`` and ``part_rows`` affect only
    performance, not the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    spark = fingerprints.sparkSession
    ship_package(spark)
    fingerprints = checkpoint(fingerprints)
    with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    distinct = checkpoint(
        with_id.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        )
    )
    pivots = np.random.default_rng(_HASH_SEED).integers(
        2**64, size=n_pivots, dtype=np.uint64
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            yield _find_spanning_edges(
                *(column.to_numpy() for column in batch.columns), pivots, max_distance
            )

    masks = F.lit(block_masks(distinct.count(), max_distance)).cast("array<bigint>")
    cells = _split_buckets_into_cells(
        _assign_buckets(distinct.withColumn("bucket", F.lit(0)), masks),
        max_distance,
        part_rows,
    )
    edges = (
        cells.repartition(get_shuffle_partitions(spark), "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, _EDGE_SCHEMA)
    )
    edges = checkpoint(edges)
    compacted_edges = edges.coalesce(1 + edges.count() // _LINKS_PER_TASK).mapInArrow(
        _compact_edges, _EDGE_SCHEMA
    )
    component_lookup = (
        distinct.join(connected_components(compacted_edges), "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("n") > 1))
        .select(
            F.col("fingerprint").alias("key"), F.coalesce("root", "node").alias("value")
        )
    )
    clustered = lookup_join(
        fingerprints,
        F.col("fingerprint"),
        component_lookup,
        "component_id",
        spread=F.col("doc_id"),
    )
    return clustered.withColumn(
        "component_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")),
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger corpora get more and wider masks.
    """
    n_blocks = max_distance + 1
    required_bits = math.log2(max(n_fingerprints / _TARGET_BUCKET_SIZE, 1))
    while (
        64 * (n_blocks - max_distance) / n_blocks < required_bits
        and n_blocks < 2 * max_distance
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    """Explode each row once per mask, assigning a sub-bucket of its ``bucket`` keyed by the masked fingerprint."""
    buckets = F.transform(
        masks,
        lambda mask: F.xxhash64("bucket", mask, mask.bitwiseAND(F.col("fingerprint"))),
    )
    return df.select(F.explode(buckets).alias("bucket"), "fingerprint", "node")


def _split_buckets_into_cells(
    bucketed: DataFrame, max_distance: int, part_rows: int, depth: int = 0
) -> DataFrame:
    """Split buckets into cells of bounded size so that every near-duplicate pair in a bucket shares a cell."""
    part_counts = bucketed.groupBy(F.col("bucket").alias("key")).agg(
        F.ceil(F.count("*") / part_rows).alias("value")
    )
    oversized = checkpoint(part_counts.filter(F.col("value") > 1))
    max_part_count = oversized.agg(F.max("value")).first()[0]
    if max_part_count is None:
        return bucketed.withColumnRenamed("bucket", "cell")
    with_parts = lookup_join(
        bucketed, F.col("bucket"), oversized, "parts", spread=F.col("fingerprint")
    ).fillna(1, "parts")
    if max_part_count <= _MAX_PARTS or depth == _MAX_DEPTH:
        return _pair_bucket_parts(with_parts)

    skewed = checkpoint(with_parts.filter(F.col("parts") > _MAX_PARTS))
    masks = _build_balanced_masks(skewed, max_distance + 1)
    with_masks = lookup_join(
        skewed,
        F.col("bucket"),
        masks,
        "masks",
        F.col("fingerprint"),
        8 * F.size("value"),
    )
    rebucketed_cells = _split_buckets_into_cells(
        _assign_buckets(with_masks, F.col("masks")), max_distance, part_rows, depth + 1
    )
    return _pair_bucket_parts(with_parts.filter(F.col("parts") <= _MAX_PARTS)).union(
        rebucketed_cells
    )


def _build_balanced_masks(df: DataFrame, n_blocks: int) -> DataFrame:
    """Build disjoint masks for each bucket, assigning bits round-robin in order of how evenly they split it."""
    imbalance_sql = ", ".join(
        f"struct(abs(sum(2 * getbit(fingerprint, {bit}) - 1)), {bit} as bit)"
        for bit in range(64)
    )
    ranked = df.groupBy("bucket").agg(
        F.expr(f"sort_array(array({imbalance_sql})).bit as bits")
    )
    mask_sql = f"aggregate(filter(bits, (bit, n) -> n % {n_blocks} = block), 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return ranked.selectExpr(
        "bucket as key",
        f"transform(sequence(0, {n_blocks - 1}), block -> {mask_sql}) as value",
    )


def _pair_bucket_parts(df: DataFrame) -> DataFrame:
    """Hash each bucket's rows into parts and replicate them into one cell per pair of parts."""
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other_part = F.pmod(part + F.col("step"), F.col("parts"))
    cell = F.xxhash64("bucket", F.least(part, other_part), F.greatest(part, other_part))
    replicated = df.withColumn(
        "step",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("parts") - 1, F.lit(1)))),
    )
    return replicated.select(cell.alias("cell"), "fingerprint", "node")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no cell spans two batches. The input must be sorted by cell."""
    pending = []
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start:
            yield pa.concat_batches([*pending, batch[:last_cell_start]])
            pending = []
        pending.append(batch[last_cell_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_spanning_edges(
    cells: np.ndarray,
    fingerprints: np.ndarray,
    nodes: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    fingerprints = fingerprints.view(np.uint64)
    # Sorting by distance to the first pivot limits each row's candidates to a short contiguous range in its cell.
    sort_keys = 128 * np.unique(cells, return_inverse=True)[1] + np.bitwise_count(
        fingerprints ^ pivots[0]
    )
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    fingerprints = fingerprints[order]
    nodes = nodes[order]
    pivot_distances = np.bitwise_count(fingerprints ^ pivots[1:, None]).view(np.int8)
    indices = np.arange(len(nodes))
    n_candidates = (
        np.searchsorted(sort_keys, sort_keys + max_distance, side="right") - indices - 1
    )

    roots = indices.copy()
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(n_candidates) // _PAIR_BATCH_SIZE)) + 1
    )
    for start, stop in pairwise([0, *boundaries, len(indices)]):
        a = np.repeat(indices[start:stop], n_candidates[start:stop])
        b = concat_ranges(indices[start:stop] + 1, n_candidates[start:stop])
        a, b = _filter_pairs(roots[a] != roots[b], a, b)
        for distances in pivot_distances:
            a, b = _filter_pairs(
                np.abs(distances[a] - distances[b]) <= max_distance, a, b
            )
        roots = _union_components(
            roots,
            *_filter_pairs(
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance,
                a,
                b,
            ),
        )
    return pa.record_batch(
        list(_filter_pairs(roots != indices, nodes, nodes[roots])), ["a", "b"]
    )


def _compact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compact each bounded buffer of edges into star graphs to reduce the work in the distributed steps."""

    def build_star_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[
            _union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
        return pa.record_batch(
            list(_filter_pairs(roots != nodes, nodes, roots)), ["a", "b"]
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= 2 * _LINKS_PER_TASK:
            yield build_star_edges(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield build_star_edges(buffer)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components joined by edges ``(a, b)`` and return the smallest index in each index's component."""
    while True:
        a, b = _filter_pairs(roots[a] != roots[b], roots[a], roots[b])
        if not len(a):
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _filter_pairs(
    condition: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(condition)
    return a[indices], b[indices]
