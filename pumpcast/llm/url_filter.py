"""URL allowlists and blocklists, indexed as sorted arrays of 64-bit digests.

Spark hashes and sorts the rules into shard files, which each executor downloads to local disk once. Tasks memory-map
them, so all workers on a machine share one copy and read only the pages that a binary search touches. URLs are never
shuffled. Digest matches are verified against the stored text, so hash collisions cannot affect a verdict.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pumpcast.cluster import checkpoint, resolve_output_dir, ship_package
from pumpcast.llm.lookups import unique_column_name
from pumpcast.llm.texts import as_bytes
from pumpcast.llm.urls import url_host, url_path
from pumpcast.sources.files import Folder

VERDICTS = ("allow", "block")

# The seed used by Spark's xxhash64.
_SEED = 42
# Suffix of the sentinel entry that marks a host as having rules. It cannot occur in a URL's host or path.
_HAS_RULES = "?"
_SHARD_SCHEMA = pa.schema(
    {"digest": pa.int64(), "entry": pa.large_binary(), "verdict": pa.int8()}
)


@dataclass(frozen=True)
class UrlIndex:
    """A sharded rule index: shard file names on the executors, plus bounds that limit a URL's candidate rules."""

    files: tuple[str, ...]
    max_labels: int
    path_lengths: tuple[int, ...]
    digest_mask: int

    def find(self, entries: list[bytes]) -> np.ndarray:
        """Return each entry's verdict as an index into ``VERDICTS``, or -1 if the entry is not found."""
        keys = np.fromiter(
            map(xxh64_intdigest, entries, repeat(_SEED)), np.uint64, len(entries)
        ).view(np.int64)
        keys &= self.digest_mask
        results = np.full(len(entries), -1)
        texts = pa.array(entries, pa.large_binary())
        for shard_id, file_name in enumerate(self.files):
            query_idx = np.flatnonzero(keys % len(self.files) == shard_id)
            if not len(query_idx) or not file_name:
                continue
            with pa.memory_map(SparkFiles.get(file_name)) as mapped_file:
                shard = pa.ipc.open_stream(mapped_file).read_next_batch()
                digests, verdicts = (
                    shard["digest"].to_numpy(),
                    shard["verdict"].to_numpy(),
                )
                pos, end = (
                    np.searchsorted(digests, keys[query_idx], side)
                    for side in ("left", "right")
                )
                while (pending := pos < end).any():
                    query_idx, pos, end = query_idx[pending], pos[pending], end[pending]
                    is_match = pc.equal(
                        shard["entry"].take(pos), texts.take(query_idx)
                    ).to_numpy(zero_copy_only=False)
                    results[query_idx[is_match]] = verdicts[pos[is_match]]
                    pos = pos + 1
        return results

    def best_rules(self, hosts: list[bytes], paths: list[bytes]) -> list[dict | None]:
        """Return the longest matching rule for each URL. Paths are only looked up for domains that have rules."""
        domains_by_host = {host: list(self._domains(host)) for host in set(hosts)}
        unique_domains = list(
            {domain for domains in domains_by_host.values() for domain in domains}
        )
        sentinel_results = self.find(
            [domain + _HAS_RULES.encode() for domain in unique_domains]
        )
        domains_with_rules = {
            unique_domains[i] for i in np.flatnonzero(sentinel_results >= 0)
        }
        candidates = [
            (row, domain, path[:length])
            for row, (host, path) in enumerate(zip(hosts, paths))
            for domain in domains_by_host[host]
            if domain in domains_with_rules
            for length in self.path_lengths
            if length <= len(path)
        ]
        verdicts = self.find([domain + path for _, domain, path in candidates])
        matches = []
        for i in np.flatnonzero(verdicts >= 0).tolist():
            row, domain, path = candidates[i]
            rule = (domain + path).decode(errors="replace")
            matches.append((len(rule), len(domain), row, rule, VERDICTS[verdicts[i]]))
        best_by_row = {
            row: {"rule": rule, "verdict": verdict}
            for _, _, row, rule, verdict in sorted(matches)
        }
        return [best_by_row.get(row) for row in range(len(hosts))]

    def _domains(self, host: bytes) -> Iterator[bytes]:
        labels = host.rsplit(b".", self.max_labels)
        return (
            b".".join(labels[-n:])
            for n in range(1, min(len(labels), self.max_labels) + 1)
        )


def build_url_index(
    rules: DataFrame,
    shard_bytes: int = 2**26,
    max_bytes: int = 2**35,
    digest_bits: int = 64,
) -> UrlIndex:
    """Index ``rules`` (``host``, ``path``, ``verdict``) and distribute the index to this session's executors.

    A null path is treated as empty and matches every path. Rules are ignored if they have no host, have a verdict
    other than allow or block, or can never match a URL. If a rule has both verdicts, block takes precedence. Tasks
    sort and write shards of about ``shard_bytes`` in parallel. Raises ``ValueError`` if the estimated size exceeds
    ``max_bytes``, the disk limit per machine. Lowering ``digest_bits`` only makes hash collisions more frequent.
    """
    spark = rules.sparkSession
    ship_package(spark)
    mask = -1 if digest_bits == 64 else 2**digest_bits - 1
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("host").rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/[^?#]*)?\z")
        & F.col("verdict").isin(*VERDICTS)
    )
    host = url_host(F.concat(F.lit("://"), "host"))
    is_block = (F.col("verdict") == "block").cast("tinyint")
    rules = checkpoint(
        rules.filter(is_valid).select(
            host.alias("host"), path.alias("path"), is_block.alias("verdict")
        )
    )
    n_bytes, max_labels, path_lengths = rules.agg(
        F.coalesce(
            F.sum(2 * F.octet_length("host") + F.octet_length("path") + 36), F.lit(0)
        ),
        F.max(F.size(F.split("host", r"\."))),
        F.sort_array(F.collect_set(F.octet_length("path"))),
    ).first()
    if n_bytes > max_bytes:
        raise ValueError(
            f"the rules would take {n_bytes} bytes on every executor's disk; max_bytes is {max_bytes}"
        )
    if not n_bytes:
        return UrlIndex((), 0, (), mask)

    rule_and_sentinel = F.array(
        F.concat("host", "path"), F.concat("host", F.lit(_HAS_RULES))
    )
    entries = (
        rules.select(F.explode(rule_and_sentinel).alias("entry"), "verdict")
        .groupBy("entry")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.xxhash64("entry").bitwiseAND(F.lit(mask)).alias("digest"),
            "entry",
            "verdict",
        )
    )
    return UrlIndex(
        _publish_shards(entries, math.ceil(n_bytes / shard_bytes)),
        max_labels,
        tuple(path_lengths),
        mask,
    )


def _publish_shards(entries: DataFrame, n_shards: int) -> tuple[str, ...]:
    """Write one shard per task to shared storage for executors to fetch. Empty shards get an empty file name."""
    spark = entries.sparkSession
    output_dir = resolve_output_dir(spark)
    shards_df = (
        entries.withColumn("shard", F.pmod("digest", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("digest")
        .mapInArrow(_serialize_shard, "shard int, content binary")
    )
    # Only the text writer stores raw bytes without framing. Its trailing newline falls after the Arrow stream's end.
    text_df = shards_df.withColumn("content", F.col("content").cast("string"))
    text_df.write.partitionBy("shard").text(output_dir, compression="none")
    files = []
    for shard_id in range(n_shards):
        shard_dir = Folder(spark, f"{output_dir}/shard={shard_id}")
        files.append(next(shard_dir.names("part-*"), ""))
        if files[-1]:
            spark.sparkContext.addFile(f"{shard_dir.path}/{files[-1]}")
    return tuple(files)


def _serialize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a shard's sorted entries as a single-batch Arrow stream for zero-copy memory mapping."""
    if batches := list(filter(len, batches)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _SHARD_SCHEMA) as writer:
            writer.write_batch(
                pa.concat_batches(
                    [
                        batch.select(_SHARD_SCHEMA.names).cast(_SHARD_SCHEMA)
                        for batch in batches
                    ]
                )
            )
        yield pa.record_batch(
            {
                "shard": batches[0]["shard"][:1],
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def apply_url_rules(
    pages: DataFrame, index: UrlIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, plus the matching ``rule`` and its ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match wins,
    with ties broken by the longer host. Unmatched URLs, including null or malformed ones, get the ``default`` verdict.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = index.best_rules(as_bytes(hosts), as_bytes(paths))
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        return pa.array([rule or {"verdict": default} for rule in matches], result_type)

    decision_col = unique_column_name(pages, "_decision")
    parsed_df = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    result_df = parsed_df.withColumn(decision_col, match_rules("host", "path"))
    return result_df.withColumns(
        {name: F.col(decision_col)[name] for name in ("rule", "verdict")}
    ).drop(decision_col)
