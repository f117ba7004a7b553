"""Cross-document substring deduplication using prefix doubling.

A window of words can only be a duplicate if both of its halves are. The first level therefore compares all short
windows, and each later level extends only the duplicates to twice their length, until the target length is reached
or no candidates remain.

Documents are shuffled once, into chunks of a few megabytes. At each level, a chunk sends its candidate hashes to
buckets, packed into one row per bucket, and the buckets respond with the positions of the duplicates. Windows are
deduplicated within each chunk first, so even the most common phrase adds only one entry per chunk to its bucket. As
the corpus grows, each row holds fewer windows (down to one), so rows are encoded and decoded column-wise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from pumpcast.arrow import to_list_array
from pumpcast.cluster import ship_package, get_shuffle_partitions
from pumpcast.llm.runs import (
    serialize_runs,
    deserialize_runs,
    delta_encode_runs,
    delta_decode_runs,
)
from pumpcast.llm.texts import Words, as_bytes, sizes_to_offsets

_MAX_ID = np.iinfo(np.int64).max
_RESULT_DDL = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, length: bigint>>"

# A message with keys is a lookup request. One without is already resolved: its positions are duplicates or, if it
# has leaders (first occurrences within the chunk), each position is a duplicate only if its leader is.
_MESSAGE_DDL = "bucket bigint, chunk bigint, positions binary, keys binary, doc_ids binary, leaders binary"
_MESSAGE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("chunk", pa.int64()),
        *((name, pa.binary()) for name in ("positions", "keys", "doc_ids", "leaders")),
    ]
)


def window_lengths(window_words: int, first_words: int) -> list[int]:
    """Return the window length at each level. The two halves may overlap at the last level."""
    lengths = [min(first_words, window_words)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))
    return lengths


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    keep_spacing: bool = True,
    first_words: int = 4,
    chunk_bytes: int = 2**22,
) -> DataFrame:
    """Remove from ``text`` every ``window_words``-word window that also occurs under a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``removed`` (the removed spans, as ``start`` and ``length`` in words).
    Windows are matched against the original input. With ``keep_spacing``, each span is removed with its trailing
    whitespace and the rest of the text is unchanged; otherwise the remaining words are joined by single spaces and
    null text becomes empty.

    No rows are dropped. Repeats within a document are kept, and rows with the same id are not deduplicated against
    each other. A null id is treated as the largest. Windows are compared by a 64-bit hash within buckets of bounded
    size, so the false positive probability per window is below 1e-12 regardless of corpus size. ``first_words`` and
    ``chunk_bytes`` only affect performance.
    """
    if min(window_words, first_words) < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    ship_package(spark)
    added_schema = StructType.fromDDL(_RESULT_DDL)
    docs = docs.drop(*added_schema.names)
    # Rename the caller's columns by position to avoid collisions with internal columns.
    aliases = [
        name.lower() if name.lower() in ("doc_id", "text") else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    aliased_df = docs.toDF(*aliases)
    n_bytes = (
        aliased_df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 64)
        ).first()[0]
        or 0
    )
    n_chunks = max(math.ceil(n_bytes / chunk_bytes), get_shuffle_partitions(spark))
    n_buckets = max(math.ceil(n_chunks / 3), get_shuffle_partitions(spark))

    def group_by_chunk():
        return aliased_df.withColumn(
            "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks))
        ).groupBy("chunk")

    duplicates, prev_length = None, 0
    for length in window_lengths(window_words, first_words):
        level = _Level(length, prev_length, length == window_words, n_buckets)
        if duplicates is None:
            requests_df = group_by_chunk().applyInArrow(
                level.asking_for_all(), _MESSAGE_DDL
            )
        else:
            requests_df = (
                group_by_chunk()
                .cogroup(duplicates)
                .applyInArrow(level.asking_for_extensions(), _MESSAGE_DDL)
            )
        duplicates = (
            requests_df.groupBy("bucket")
            .applyInArrow(_answer, _MESSAGE_DDL)
            .groupBy("chunk")
        )
        prev_length = length

    def remove_duplicate_spans(rows: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        return chunk.without(
            np.flatnonzero(chunk.marked(responses)), window_words, keep_spacing
        )

    result_df = (
        group_by_chunk()
        .cogroup(duplicates)
        .applyInArrow(
            remove_duplicate_spans, StructType([*aliased_df.schema, *added_schema])
        )
    )
    return result_df.toDF(*docs.columns, *added_schema.names)


class _Chunk:
    """A chunk of documents, sorted deterministically so that word positions are consistent across levels."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["chunk"][0].as_py()
        self.rows = rows.drop_columns("chunk").sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.doc_ids = (
            self.rows["doc_id"].cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
        )
        self.texts = as_bytes(self.rows["text"])
        self.words = Words(self.texts)

    def marked(self, responses: pa.Table) -> np.ndarray:
        """Return a mask of the words that start a duplicate window according to ``responses``."""
        is_duplicate = np.zeros(len(self.words), bool)
        followers = responses.filter(responses["leaders"].is_valid())
        is_duplicate[
            delta_decode_runs(
                responses["positions"].filter(responses["leaders"].is_null())
            )
        ] = True
        is_duplicate[delta_decode_runs(followers["positions"])] = is_duplicate[
            delta_decode_runs(followers["leaders"])
        ]
        return is_duplicate

    def without(self, windows: np.ndarray, length: int, keep_spacing: bool) -> pa.Table:
        words, texts = self.words, list(self.texts)
        text_idx = words.text_of[windows]
        is_span_start = (np.diff(windows, prepend=0) > length) | (
            np.diff(text_idx, prepend=-1) != 0
        )
        starts = windows[is_span_start]
        stops = windows[np.roll(is_span_start, -1)] + length
        text_idx = text_idx[is_span_start]
        n_spans = np.bincount(text_idx, minlength=len(texts))

        # Extend each span to the start of the next word or the end of its text.
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[stops],
            words.text_starts[text_idx + 1] - 1,
        )
        byte_ranges = (
            np.column_stack([words.starts[starts], byte_ends])
            - words.text_starts[text_idx, None]
        )
        for row, (first, last) in enumerate(pairwise(sizes_to_offsets(n_spans))):
            if first < last:
                boundaries = [
                    0,
                    *byte_ranges[first:last].ravel().tolist(),
                    len(texts[row]),
                ]
                parts = [
                    texts[row][start:stop]
                    for start, stop in zip(boundaries[0::2], boundaries[1::2])
                ]
                texts[row] = b"".join(parts) if parts[-1] else b"".join(parts).rstrip()
        if keep_spacing:
            deduped_texts = pa.array(
                texts, pa.binary(), mask=self.rows["text"].is_null().to_numpy()
            )
        else:
            deduped_texts = pa.array(
                [b" ".join(text.split()) for text in texts], pa.binary()
            )

        spans = pa.StructArray.from_arrays(
            [starts - words.first[text_idx], stops - starts], ["start", "length"]
        )
        columns = dict(zip(self.rows.column_names, self.rows.columns))
        return pa.table(
            columns
            | {
                "text": deduped_texts.view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.bincount(text_idx, stops - starts, len(texts)).astype(
                    np.int64
                ),
                "removed": to_list_array(spans, n_spans),
            }
        )


@dataclass(frozen=True)
class _Level:
    """One doubling step: windows of ``length`` words, each formed from two duplicate windows of ``half`` words.

    Intermediate levels keep every duplicate and use short hash keys, since a collision only adds an extra candidate.
    The last level requires a match in an earlier document.
    """

    length: int
    half: int
    is_last: bool
    n_buckets: int

    def asking_for_all(self):
        def build_requests(rows: pa.Table) -> pa.Table:
            chunk = _Chunk(rows)
            return self._questions(chunk, chunk.words.windows(self.length))

        return build_requests

    def asking_for_extensions(self):
        def build_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
            if not len(responses):
                return _MESSAGE_SCHEMA.empty_table()
            chunk = _Chunk(rows)
            is_duplicate = chunk.marked(responses)
            windows = chunk.words.windows(self.length)
            return self._questions(
                chunk,
                windows[
                    is_duplicate[windows]
                    & is_duplicate[windows + self.length - self.half]
                ],
            )

        return build_requests

    def _questions(self, chunk: _Chunk, windows: np.ndarray) -> pa.Table:
        if not len(windows):
            return _MESSAGE_SCHEMA.empty_table()
        digests = np.fromiter(
            map(xxh3_128_digest, chunk.words.phrases(windows, self.length)),
            "S16",
            len(windows),
        )
        keys, bucket_hashes = digests.view("<u8").reshape(-1, 2).T
        doc_ids = chunk.doc_ids[chunk.words.text_of[windows]]
        window_idx = np.arange(len(windows))
        leader_idx = _min_per_key(keys, window_idx)[0]

        def emit(
            buckets: np.ndarray | list[int],
            selection: np.ndarray,
            sizes: np.ndarray | list[int],
            **extra_columns,
        ) -> None:
            chunk_ids = np.full(len(sizes), chunk.number)
            positions = delta_encode_runs(windows[selection], sizes)
            messages.append(
                _build_message_table(
                    bucket=buckets,
                    chunk=chunk_ids,
                    positions=positions,
                    **extra_columns,
                )
            )

        is_resolved = leader_idx != window_idx
        messages = []
        default_bucket = [chunk.number % self.n_buckets]
        if self.is_last:
            is_follower = is_resolved & (doc_ids[leader_idx] == doc_ids)
            is_resolved &= ~is_follower
            if n := is_follower.sum():
                emit(
                    default_bucket,
                    is_follower,
                    [n],
                    leaders=delta_encode_runs(windows[leader_idx[is_follower]], [n]),
                )
        else:
            is_resolved[leader_idx[is_resolved]] = True
        if n := is_resolved.sum():
            emit(default_bucket, is_resolved, [n])

        request_idx = np.flatnonzero(leader_idx == window_idx)
        buckets = (bucket_hashes[request_idx] % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        request_idx, buckets = request_idx[order], buckets[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        sizes = np.diff(starts, append=len(request_idx))
        packed_keys = serialize_runs(
            keys[request_idx].astype("<u8" if self.is_last else "<u4"), sizes
        )
        id_columns = (
            {"doc_ids": delta_encode_runs(doc_ids[request_idx], sizes)}
            if self.is_last
            else {}
        )
        emit(buckets[starts], request_idx, sizes, keys=packed_keys, **id_columns)
        return pa.concat_tables(messages)


def _build_message_table(**columns) -> pa.Table:
    """Build a table with the message schema, filling missing columns with nulls."""
    null_columns = {
        field.name: pa.nulls(len(columns["positions"]), field.type)
        for field in _MESSAGE_SCHEMA
    }
    return pa.table(null_columns | columns, _MESSAGE_SCHEMA)


def _answer(messages: pa.Table) -> pa.Table:
    """Resolve one bucket's lookup requests and pass through the messages already resolved by the chunks."""
    resolved = messages.filter(messages["keys"].is_null()).cast(_MESSAGE_SCHEMA)
    requests = messages.filter(messages["keys"].is_valid())
    if not len(requests):
        return resolved
    is_last = requests["doc_ids"][0].is_valid
    keys, sizes = deserialize_runs(requests["keys"], "<u8" if is_last else "<u4")
    if is_last:
        doc_ids = delta_decode_runs(requests["doc_ids"])
        is_duplicate = _min_per_key(keys, doc_ids)[0] < doc_ids
    else:
        is_duplicate = _min_per_key(keys, keys)[1]
    n_matches = np.add.reduceat(
        is_duplicate, sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )
    positions = delta_encode_runs(
        delta_decode_runs(requests["positions"])[is_duplicate], n_matches[n_matches > 0]
    )
    return pa.concat_tables(
        [
            resolved,
            _build_message_table(
                chunk=requests["chunk"].filter(n_matches > 0), positions=positions
            ),
        ]
    )


def _min_per_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each entry, the minimum value for its key and whether that key occurs more than once."""
    order = np.argsort(np.ascontiguousarray(keys))
    sorted_keys = keys[order]
    is_boundary = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
    in_duplicate_group = ~(is_boundary[:-1] & is_boundary[1:])
    order = order[in_duplicate_group]
    starts = np.flatnonzero(is_boundary[:-1][in_duplicate_group])
    min_values = values.copy()
    is_duplicate = np.zeros(len(keys), bool)
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], starts), np.diff(starts, append=len(order))
    )
    is_duplicate[order] = True
    return min_values, is_duplicate
