"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots and added to each pivot's posting list. A search scans
the posting lists of the query's pivots to compute footrule distances, then reranks the top candidates by exact score.

The index is sharded by vector rather than by pivot, so every shard has its own posting lists. This avoids skew from hot
pivots or heavily duplicated vectors: each task processes one shard and one query block, both of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.arrow import to_list_array, to_tensor
from pumpcast.cluster import ship_package, get_shuffle_partitions
from pumpcast.llm.texts import sizes_to_offsets

# Maximum ratio between vector norms within a shard. Needed because the pivot ranking only captures direction.
_NORM_RATIO = 1.25
_SAMPLE_PER_PIVOT = 4
_INITIAL_SEARCH_SIZE = 8
_QUERY_BATCH_SIZE = 512
_SHARD_SCHEMA = """shard bigint, ids array<bigint>, vectors array<double>, file_starts array<bigint>,
    members array<int>, positions array<smallint>"""
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded index. ``shards`` has one row per shard and can be saved as a table. ``pivots`` are unit vectors."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    n_shards: int


@dataclass(frozen=True)
class InvertedFiles:
    """One posting list per pivot: the vectors that have it among their nearest pivots, and its rank for each."""

    starts: np.ndarray
    members: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> InvertedFiles:
        distance = -(_l2_normalise(vectors) @ pivots.T)
        nearest = np.argpartition(distance, prefix - 1, axis=1)[:, :prefix]
        nearest = np.take_along_axis(
            nearest, np.argsort(np.take_along_axis(distance, nearest, 1), axis=1), 1
        ).ravel()
        members, positions = np.divmod(np.argsort(nearest, kind="stable"), prefix)
        offsets = sizes_to_offsets(np.bincount(nearest, minlength=len(pivots)))
        return cls(offsets, members.astype(np.int32), positions.astype(np.int16))

    def footrule(self, other: InvertedFiles, prefix: int) -> np.ndarray:
        """Return pairwise Spearman footrule distances to ``other``'s vectors. Missing pivots have rank ``prefix``."""
        n_rows = len(self.members) // prefix
        n_cols = len(other.members) // prefix
        distance = np.full(n_rows * n_cols, prefix * (prefix + 1), np.int32)
        row_offsets = self.members.astype(np.int64) * n_cols
        weights, other_weights = (
            2 * (prefix - postings.positions.astype(np.int32))
            for postings in (self, other)
        )
        for pivot in np.flatnonzero(np.diff(self.starts) * np.diff(other.starts)):
            left = slice(*self.starts[pivot : pivot + 2])
            right = slice(*other.starts[pivot : pivot + 2])
            distance[row_offsets[left, None] + other.members[right]] -= np.minimum(
                weights[left, None], other_weights[right]
            )
        return distance.reshape(n_rows, n_cols)


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    prefix: int = 64,
    shard_rows: int = 4096,
    seed: int = 42,
) -> PermutationIndex:
    """Index every row of ``vectors`` (``vec_id``, ``embedding``) by its ``prefix`` nearest pivots.

    Pivots are selected from a seeded sample of at most ``4 * n_pivots`` rows. A row is dropped if its id is null, or
    if its vector is null, zero, contains a null or non-finite value, or does not have the most common dimension.
    Other columns are ignored. An empty input produces an empty index.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    norm_band = F.round(F.log(_NORM_RATIO, "norm")).cast("int")
    valid_df = _filter_valid_vectors(vectors).withColumns(
        {"band": norm_band, "size": F.size("vector")}
    )
    band_counts = valid_df.groupBy("size", "band").count().collect()
    if not band_counts:
        return PermutationIndex(
            np.empty((0, 0)), 0, spark.createDataFrame([], _SHARD_SCHEMA), 0
        )
    dim_counts = np.bincount(
        [row["size"] for row in band_counts], [row["count"] for row in band_counts]
    )
    dim = int(dim_counts.argmax())
    valid_df = valid_df.filter(F.col("size") == dim)

    sample_size = _SAMPLE_PER_PIVOT * n_pivots
    sample_hash = F.xxhash64(F.lit(seed), "vec_id")
    prefiltered_df = valid_df.filter(
        F.abs(sample_hash / 2.0**63) <= 2 * sample_size / float(dim_counts[dim])
    )
    sample = (
        prefiltered_df.orderBy(sample_hash, "vector")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    sample = (
        sample
        if len(sample)
        else valid_df.select("vector").limit(sample_size).toArrow()
    )
    pivots = _farthest_point_sample(
        _l2_normalise(to_tensor(sample["vector"].combine_chunks(), dim)), n_pivots
    )
    prefix = min(prefix, len(pivots))

    shards_per_band = {
        row["band"]: math.ceil(row["count"] / shard_rows)
        for row in sorted(band_counts)
        if row["size"] == dim
    }
    offsets = sizes_to_offsets(list(shards_per_band.values()))
    bands = spark.createDataFrame(
        pa.table(
            {
                "band": list(shards_per_band),
                "first": offsets[:-1],
                "n": np.diff(offsets),
            }
        )
    )

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        shard_vectors = to_tensor(rows["vector"].combine_chunks(), dim)
        postings = InvertedFiles.of(shard_vectors, pivots, prefix)
        arrays = {
            "ids": rows["vec_id"].to_numpy(),
            "vectors": shard_vectors.ravel(),
            "file_starts": postings.starts,
            "members": postings.members,
            "positions": postings.positions,
        }
        return pa.table(
            {
                "shard": [key[0].as_py()],
                **{name: to_list_array(a, [len(a)]) for name, a in arrays.items()},
            }
        )

    shards = (
        valid_df.join(F.broadcast(bands), "band")
        .select(
            (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("n"))).alias("shard"),
            "vec_id",
            "vector",
        )
        .repartition(get_shuffle_partitions(spark), "shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return PermutationIndex(pivots, prefix, shards, int(offsets[-1]))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    tolerance: float = 0.05,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the exact inner product, with ties broken by the smaller id. Candidates are reranked in footrule order,
    in batches of doubling size, until a batch replaces at most a ``tolerance`` fraction of the top ``k``, so there is
    no cap on the number of candidates. Invalid queries produce no rows, and duplicate queries are deduplicated.
    """
    spark = queries.sparkSession
    pivots = index.pivots
    prefix = index.prefix
    ship_package(spark)
    valid_df = _filter_valid_vectors(queries).filter(
        F.size("vector") == pivots.shape[1]
    )
    n_blocks = max(1, math.ceil(valid_df.count() / block_rows))
    query_blocks = valid_df.select(
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(max(index.n_shards - 1, 0)))
        ).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"),
        "vec_id",
        "vector",
    )
    shards = index.shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1)))
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        ids, shard_vectors, *postings = (
            shard[name][0].values.to_numpy()
            for name in ("ids", "vectors", "file_starts", "members", "positions")
        )
        shard_vectors = shard_vectors.reshape(len(ids), -1)
        query_ids = block["vec_id"].to_numpy()
        query_vectors = to_tensor(block["vector"].combine_chunks(), pivots.shape[1])
        distances = chain.from_iterable(
            InvertedFiles.of(
                query_vectors[i : i + _QUERY_BATCH_SIZE], pivots, prefix
            ).footrule(InvertedFiles(*postings), prefix)
            for i in range(0, len(query_vectors), _QUERY_BATCH_SIZE)
        )
        results = []
        for query_id, query, distance in zip(query_ids, query_vectors, distances):
            candidates = np.argsort(
                distance.astype(np.min_scalar_type(prefix * (prefix + 1))),
                kind="stable",
            )
            candidates = (
                candidates[ids[candidates] != query_id] if exclude_self else candidates
            )
            results.append(_rerank(query, shard_vectors, candidates, k, tolerance))
        rows, scores = zip(*results)
        columns = (
            np.repeat(query_ids, list(map(len, rows))),
            ids[np.concatenate(rows)],
            np.concatenate(scores),
        )
        return pa.table(list(columns), _RESULT_SCHEMA)

    group_keys = ("shard", "block")
    n_partitions = get_shuffle_partitions(spark)
    shard_results = (
        shards.repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            query_blocks.repartition(n_partitions, *group_keys)
            .distinct()
            .groupBy(*group_keys)
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    df = df.withColumn(
        "norm", F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    )
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.col("norm").between(math.ulp(0), np.finfo(float).max.item())
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _farthest_point_sample(sample: np.ndarray, n: int) -> np.ndarray:
    """Select up to ``n`` distinct unit vectors by farthest point sampling, so no pivots are wasted on duplicates."""
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    while len(selected) < n and max_similarity.min() < 1 - 1e-12:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, np.einsum("ij,j->i", sample, sample[selected[-1]])
        )
    return sample[selected]


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    k: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    top_rows = candidates[:0]
    scores = np.empty(0)
    n_scored = 0
    while n_scored < len(candidates):
        batch = candidates[n_scored : max(2 * n_scored, _INITIAL_SEARCH_SIZE * k)]
        rows = np.concatenate([top_rows, batch])
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors get identical scores.
        scores = np.concatenate([scores, np.einsum("ij,j->i", vectors[batch], query)])
        top_idx = np.flatnonzero(~(scores < np.sort(scores)[-min(k, len(scores))]))
        top_idx = top_idx[np.lexsort((rows[top_idx], -scores[top_idx]))[:k]]
        n_replaced = np.count_nonzero(top_idx >= len(top_rows))
        top_rows = rows[top_idx]
        scores = scores[top_idx]
        n_scored = n_scored + len(batch)
        if n_replaced <= tolerance * k:
            break
    return top_rows, scores
