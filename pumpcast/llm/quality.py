"""Text quality classifier: gradient-boosted trees over document-level features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.arrow import to_list_array, to_tensor
from pumpcast.cluster import checkpoint, ship_package
from pumpcast.llm.boosting import BoostingSettings, GradientBoostedTrees, fit_forest
from pumpcast.llm.texts import Words, as_bytes, chunk_by_bytes

QUALITY_THRESHOLD = 0.5

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_LETTERS = string.ascii_letters.encode() + _BYTE_CLASSES["non_ascii"]

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_bytes",
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "words_from_letter",
    "plain_endings",
    "sentence_endings",
    "distinct_words",
    "top_word",
    "doubled_words",
    "distinct_pairs",
    "words_per_line",
    "finished_lines",
    "distinct_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return language-agnostic features per text, in ``FEATURE_NAMES`` order. Empty or null texts get all zeros."""
    return np.concatenate(
        [_compute_features(as_bytes(chunk)) for chunk in chunk_by_bytes(texts)]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = 42,
) -> GradientBoostedTrees:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from the text in ``docs``, joined on ``doc_id``.

    The model is fitted on a seeded sample of at most ``max_rows`` labelled documents. Their features are collected to
    the driver, but not their text. Invalid or null labels, null ids and ids with conflicting labels are dropped, and
    rows are deduplicated. If there are no labelled documents, the model predicts 0.5 for every text.
    """
    ship_package(docs.sparkSession)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0.0, 1.0))
    )
    matched_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    # Prefilter by hash so the final sort receives on the order of max_rows rows, regardless of the partition count.
    prefiltered_df = matched_labels.filter(
        F.abs(sample_hash / 2.0**63) <= 2 * max_rows / max(matched_labels.count(), 1)
    )
    sample = F.broadcast(prefiltered_df.orderBy(sample_hash, "doc_id").limit(max_rows))

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(),
            np.full(len(texts), len(FEATURE_NAMES)),
        )

    labelled_df = docs.select("doc_id", "text").join(sample, "doc_id")
    features_df = labelled_df.select(
        "doc_id", "label", extract_features("text").alias("x")
    )
    rows = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_forest(
        to_tensor(rows["x"].combine_chunks(), len(FEATURE_NAMES)),
        rows["label"].to_numpy(),
        settings,
    )


def score_quality(
    docs: DataFrame, model: GradientBoostedTrees, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability of label 1, predicted from ``text`` only. Null text is scored as empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return docs.withColumn(output_col, score("text"))


def _compute_features(texts: list[bytes]) -> np.ndarray:
    words, n = Words(texts), len(texts)
    n_words = np.maximum(words.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[: len(values)], values, n) / n_words

    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    ).reshape(n, 256)
    byte_freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    features = {
        name: byte_freqs[:, list(byte_class)].sum(axis=1)
        for name, byte_class in _BYTE_CLASSES.items()
    }
    features["byte_entropy"] = -(
        byte_freqs * np.log2(np.maximum(byte_freqs, 1e-300))
    ).sum(axis=1)
    features["log_bytes"], features["log_words"] = np.log1p(
        counts.sum(axis=1)
    ), np.log1p(words.counts)

    lengths = words.ends - words.starts
    first_byte = words.data[words.starts]
    last_byte = words.data[words.ends - 1]
    features["word_length"] = average_over_words(lengths)
    features["short_words"], features["long_words"] = average_over_words(
        lengths <= 3
    ), average_over_words(lengths > 15)
    features["words_from_letter"] = average_over_words(_byte_mask(first_byte, _LETTERS))
    features["plain_endings"] = average_over_words(
        _byte_mask(last_byte, _LETTERS + _BYTE_CLASSES["pauses"])
    )
    features["sentence_endings"] = average_over_words(_byte_mask(last_byte, b".!?"))

    codes = _factorize_words(words)
    base = max(len(words), 1)
    keys, key_idx, key_counts = np.unique(
        words.text_of * base + codes, return_inverse=True, return_counts=True
    )
    max_counts = np.zeros(n, np.int64)
    np.maximum.at(max_counts, keys // base, key_counts)
    features["distinct_words"], features["top_word"] = (
        np.bincount(keys // base, minlength=n) / n_words,
        max_counts / n_words,
    )
    features["doubled_words"] = average_over_words(key_idx[:-1] == key_idx[1:])
    bigram_starts = words.windows(2)
    bigrams = np.sort(key_idx[bigram_starts] * base + codes[bigram_starts + 1])
    bigrams = bigrams[np.diff(bigrams, prepend=-1) != 0]
    features["distinct_pairs"] = np.bincount(
        keys[bigrams // base] // base, minlength=n
    ) / np.maximum(n_words - 1, 1)

    lines_by_text = [
        [line for line in map(bytes.strip, text.splitlines()) if line] for text in texts
    ]
    n_lines = np.maximum([len(lines) for lines in lines_by_text], 1)
    features["words_per_line"] = words.counts / n_lines
    features["finished_lines"] = [
        sum(line[-1] in b".!?" for line in lines) for lines in lines_by_text
    ] / n_lines
    features["distinct_lines"] = [len(set(lines)) for lines in lines_by_text] / n_lines
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _byte_mask(values: np.ndarray, byte_class: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_class))[values]


def _factorize_words(words: Words) -> np.ndarray:
    """Dictionary-encode words as integer codes in ``[0, len(words))``."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    segments = pa.Array.from_buffers(pa.large_binary(), 2 * len(words), buffers)
    return (
        pc.dictionary_encode(segments.take(np.arange(0, len(segments), 2)))
        .indices.to_numpy()
        .astype(np.int64)
    )
