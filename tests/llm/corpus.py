"""Small test corpora and reference implementations of several operators. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.types import StructType

from pumpcast.sources.literals import create_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def make_df(spark, schema: str, rows):
    column_names = StructType.fromDDL(schema).names
    return create_dataframe(
        spark, (dict(zip(column_names, values)) for values in rows), schema
    )


def documents(spark, rows):
    return make_df(spark, "doc_id bigint, text string", rows)


def read_sample(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text in which every third word is an English stop word."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("bdegiklmnorstu", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if i % 3 == 2 else word
        for i, word in enumerate(random_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_words: int = 4) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(tokens[i : i + shingle_words]).encode(), 42):064b}"
        for i in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def classes(items: dict, has_edge) -> dict:
    """Map each ID to the smallest ID in its connected component. ``has_edge`` tests whether two items are adjacent."""
    roots, unvisited = {}, dict(sorted(items.items()))
    while unvisited:
        root = next(iter(unvisited))
        queue = [(root, unvisited.pop(root))]
        for item_id, item in queue:
            roots[item_id] = root
            queue += [
                (other_id, unvisited.pop(other_id))
                for other_id in list(unvisited)
                if has_edge(item, unvisited[other_id])
            ]
    return roots


def deduplicate_spans(docs, ngram_size: int = 13) -> list[tuple[int | None, list[str]]]:
    """Return each document's words, dropping those in an n-gram that also occurs in a document with a smaller ID."""
    tokenized_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, words(text))
        for doc_id, text in docs
    ]
    min_rank_by_ngram, results = {}, []
    for _, rank, tokens in tokenized_docs:
        for i in range(len(tokens) - ngram_size + 1):
            ngram = tuple(tokens[i : i + ngram_size])
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for doc_id, rank, tokens in tokenized_docs:
        duplicate_starts = (
            i
            for i in range(len(tokens) - ngram_size + 1)
            if min_rank_by_ngram[tuple(tokens[i : i + ngram_size])] < rank
        )
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(ngram_size)
        }
        results.append(
            (
                doc_id,
                [word for i, word in enumerate(tokens) if i not in duplicate_positions],
            )
        )
    return results
