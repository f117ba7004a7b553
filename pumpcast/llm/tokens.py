"""Tokenization of documents into pieces that fit within a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pumpcast.arrow import to_list_array
from pumpcast.cluster import ship_package
from pumpcast.llm.texts import (
    as_bytes,
    sizes_to_offsets,
    is_whitespace,
    chunk_by_bytes,
    concat_ranges,
)

ID_BYTES = 4

_BATCH_BYTES = 2**23
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 256
_PUNCTUATION = b"!#$%&)*,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION))
# Smallest leading byte of any combining mark in UTF-8.
_FIRST_MARK_BYTE = 0xCC
_PROBE_TEXT = "It's  12.5%\tOF\n\nthe Ünits , J\u030c \u0301x "
_PROBE_TEXT += " ".join(f"We'll{chr(c)}'s a{chr(c)}b" for c in _PUNCTUATION)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split into pieces of ``max_tokens`` (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). Null or empty text yields one piece containing only the EOS token. Duplicate rows
    and null ids get no special handling, and other columns are ignored. ``tokenizer_file`` is read on the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    encoded_eos = eos_token_id.to_bytes(ID_BYTES, "little")
    piece_bytes = ID_BYTES * max_tokens

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(vocabulary.value)
        for batch in batches:
            row_offset = 0
            for chunk in chunk_by_bytes(batch["text"], _BATCH_BYTES):
                encoded = [ids + encoded_eos for ids in encoder.encode(chunk)]
                pieces = [
                    ids[i : i + piece_bytes]
                    for ids in encoded
                    for i in range(0, len(ids), piece_bytes)
                ]
                piece_counts = np.array(
                    [-(-len(ids) // piece_bytes) for ids in encoded], np.int64
                )
                piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(
                            np.repeat(row_offset + np.arange(len(chunk)), piece_counts)
                        ),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * max_tokens,
                        "length": pa.array(
                            [len(piece) // ID_BYTES for piece in pieces], pa.int64()
                        ),
                        "ids": pa.array(pieces, pa.binary()),
                    }
                )
                row_offset += len(chunk)
        # Python workers are reused, so release the memory left over from the word tables for later tasks.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class Encoder:
    """Tokenizer wrapper that returns token ids as packed bytes.

    Some tokenizers ignore case and whitespace and never merge a letter with the punctuation after it. If a probe text
    confirms this behaviour, each distinct word is tokenized only once and the most frequent words' ids are cached.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memory = (
            pa.array([], pa.binary()),
            pa.array([], pa.list_(pa.uint32())),
            np.empty(0, np.int64),
        )
        self.goes_by_word = self._by_word(pa.array([_PROBE_TEXT])) == [
            self._whole(_PROBE_TEXT.encode())
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.goes_by_word:
            return [self._whole(text) for text in as_bytes(texts)]
        # Special tokens are matched before lowercasing and punctuation splitting, so encode such texts whole.
        return [
            (
                self._whole(text)
                if any(map(text.lower().__contains__, self._added))
                else ids
            )
            for text, ids in zip(as_bytes(texts), self._by_word(texts))
        ]

    def _whole(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return np.array(ids, "<u4").tobytes()

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        dictionary, ids, frequencies = self._memory
        words, chunk_word_offsets = zip(*map(_pre_tokenize, chunk_by_bytes(texts)))
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([dictionary, *words]))
        codes = dict_encoded.indices.to_numpy()[len(dictionary) :]
        dictionary = dict_encoded.dictionary
        uncached_batches = (
            dictionary[i : i + _WORDS_PER_CALL]
            for i in range(len(ids), len(dictionary), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([ids, *map(self._each_word, uncached_batches)])

        frequencies = np.pad(
            frequencies, (0, len(dictionary) - len(frequencies))
        ) + np.bincount(codes, minlength=len(dictionary))
        top_idx = np.sort(np.argsort(-frequencies)[:_WORD_CACHE_SIZE])
        self._memory = dictionary.take(top_idx), ids.take(top_idx), frequencies[top_idx]

        def gather_ids(
            chunk_codes: np.ndarray, word_offsets: np.ndarray
        ) -> Iterator[bytes]:
            ids_per_word = ids.take(chunk_codes)
            values = ids_per_word.values.to_numpy().astype("<u4", copy=False)
            return (
                values[start:stop].tobytes()
                for start, stop in pairwise(
                    ids_per_word.offsets.to_numpy()[word_offsets]
                )
            )

        return list(
            chain.from_iterable(
                map(
                    gather_ids,
                    np.split(codes, sizes_to_offsets(list(map(len, words)))[1:-1]),
                    chunk_word_offsets,
                )
            )
        )

    def _each_word(self, words: pa.Array) -> pa.ListArray:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(words))
        return to_list_array(np.array(encoding.ids, np.uint32), counts)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, with A-Z lowercased and punctuation split off, and the word offset of each text."""
    texts = as_bytes(texts)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    lowered = data | 0x20
    is_space = is_whitespace(data)
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    # Preserve the case of a letter before a combining mark, since a composed form may exist for only one case.
    normalised = np.where(
        is_letter & (np.roll(data, -1) < _FIRST_MARK_BYTE), lowered, data
    )[~is_space]
    is_word_start = ~is_space & (
        np.roll(is_space, 1) | (np.roll(is_letter, 1) & _IS_PUNCTUATION[data])
    )
    offsets = np.append(
        np.flatnonzero(is_word_start[~is_space]), len(normalised)
    ).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(normalised)],
    )
    return words, np.searchsorted(
        np.flatnonzero(is_word_start),
        sizes_to_offsets([len(text) + 1 for text in texts]),
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: str) -> Encoder:
    """Return the encoder shared by all tasks in a worker process."""
    return Encoder(vocabulary)
