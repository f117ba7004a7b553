"""Corpus queries that run the operators with production settings: ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.llm.boosting import GradientBoostedTrees
from pumpcast.llm.mixing import MixtureConfig, domain_of, mix_sources, word_count
from pumpcast.llm.neighbours import build_index, search
from pumpcast.llm.packing import pack_pieces
from pumpcast.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from pumpcast.llm.simhash import near_duplicate_classes
from pumpcast.llm.substrings import remove_repeated_passages
from pumpcast.llm.templates import extract_main_text
from pumpcast.llm.tokens import tokenize_pieces
from pumpcast.llm.url_filter import build_url_index, apply_url_rules
from pumpcast.sources.catalog import table_path

QUERY_EVERY, N_NEIGHBOURS = 20, 20
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PASSAGE_WORDS = 13
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Mixture weight and source numbers per domain, followed by the language weights applied within each domain.
_DOMAINS = {
    "web": (50, range(0, 10)),
    "knowledge": (30, range(10, 16)),
    "books": (20, range(16, 20)),
}
_LANGUAGES = {"en": 50, "de": 15, "es": 20, "fr": 15}
RECIPE = MixtureConfig(
    weights={(domain,): weight for domain, (weight, _) in _DOMAINS.items()}
    | {
        (domain, lang): weight
        for domain in _DOMAINS
        for lang, weight in _LANGUAGES.items()
    },
    domains={
        f"src{number}": domain
        for domain, (_, numbers) in _DOMAINS.items()
        for number in numbers
    },
    token_share=0.8,
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for every 20th id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0),
        N_NEIGHBOURS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the held-out test split (one third of ids, by hash)."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> GradientBoostedTrees:
    """Train the quality classifier on ``docs``, excluding held-out labels."""
    return train_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(
            ~is_held_out(F.col("doc_id"))
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(docs, quality_model(spark, data_dir, docs))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    clusters = near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the remaining text's SHA-256 per document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_passages(docs, PASSAGE_WORDS, keep_spacing=False)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), ["host", "path", "verdict"])
    )
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_url_index(rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture: one row per sampled document and epoch, with domain, lang, source and word count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = docs.select(
        "doc_id", "lang", "source", word_count(F.col("text")).alias("n_tokens")
    )
    mixture_df = mix_sources(token_counts, RECIPE, tokens=F.col("n_tokens"))
    return mixture_df.select(
        "doc_id",
        "epoch",
        domain_of(RECIPE).alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def packed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Return each piece's packed position and token id checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed_df = pack_pieces(pieces if keep_ids else pieces.drop("ids"), SEQUENCE_TOKENS)
    return (
        packed_df.select(*packed_df.drop("ids").columns, "ids")
        if keep_ids
        else packed_df
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise all documents and pack them into 4,096-token sequences, returning one row per piece."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)
