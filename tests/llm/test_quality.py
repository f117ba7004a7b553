"""Tests for the quality classifier. The high- and low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pumpcast.llm.boosting import BoostingSettings, fit_forest
from pumpcast.llm.quality import (
    FEATURE_NAMES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from pumpcast.llm.queries import quality_scores
from tests.llm.corpus import documents, make_df, generate_text, read_sample

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_text_features_match_hand_computed_values():
    texts = pa.array(["Go go go go.\nGo go go go.\n\n## 12", None, " \n", "go go"])
    example, null, blank, last = (
        dict(zip(FEATURE_NAMES, row)) for row in extract_text_features(texts)
    )
    expected = {
        "distinct_words": 0.5,
        "top_word": 0.4,
        "doubled_words": 0.2,
        "distinct_pairs": 6 / 9,
        "digits": 2 / 32,
    }
    expected |= {
        "word_length": 2.2,
        "words_per_line": 10 / 3,
        "finished_lines": 2 / 3,
        "distinct_lines": 2 / 3,
    }
    assert {name: example[name] for name in expected} == pytest.approx(expected)
    assert not any(null.values()) and not blank["log_words"]
    assert list(last.values()) == extract_text_features(texts[3:])[0].tolist()


def test_forest_learns_xor_and_predictions_match_recursive_traversal():
    x = np.random.default_rng(0).normal(size=(1500, 3))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > -0.2)).astype(float)
    forest = fit_forest(
        x[:1000], y[:1000], BoostingSettings(n_trees=30, feature_share=1)
    )
    assert np.mean((forest.probability(x[1000:]) >= 0.5) == y[1000:]) > 0.95

    def get_leaf_value(row, root, node=0):
        if node >= 2**forest.depth - 1:
            return forest.value[root + node]
        goes_right = row[forest.feature[root + node]] > forest.threshold[root + node]
        return get_leaf_value(row, root, 2 * node + 1 + int(goes_right))

    margins = np.array(
        [
            forest.base + sum(get_leaf_value(row, 31 * tree) for tree in range(30))
            for row in x[:20]
        ]
    )
    np.testing.assert_allclose(forest.probability(x[:20]), 1 / (1 + np.exp(-margins)))


def test_held_out_accuracy_on_sample(spark, sample_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert scores.keys() == {
        doc["doc_id"] for doc in read_sample(sample_dir, "documents")
    }
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in read_sample(sample_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            scores[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.9


def test_caps_training_rows_and_handles_invalid_labels_and_edge_case_texts(
    spark, monkeypatch
):
    fit_calls = []
    monkeypatch.setattr(
        "pumpcast.llm.quality.fit_forest",
        lambda *args: fit_calls.append(args) or fit_forest(*args),
    )
    pairs = [
        (i, generate_text(i, 60) if i % 2 else "SPAM$$ " * (40 + i)) for i in range(60)
    ]
    edge_case_labels = [(0, 0), (1, 0), (2, None), (3, 7), (None, 1), (999, 1)]
    labels = make_df(
        spark, LABEL_SCHEMA, [(i, i % 2) for i in range(60)] + edge_case_labels
    )
    model = train_quality_model(documents(spark, pairs * 2), labels, max_rows=30)
    assert len(fit_calls[0][1]) == 30

    unseen = [
        (1, generate_text(99, 200_000)),
        (2, "JUNK## " * 50),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    scored_df = score_quality(
        documents(spark, unseen).withColumn("score", F.lit("old")), model
    )
    prose_score, spam_score, *empty_scores = (
        score for _, score in sorted(scored_df.select("doc_id", "score").collect())
    )
    assert (
        prose_score > 0.5 > spam_score
        and len(empty_scores) == 3
        and len(set(empty_scores)) == 1
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some text")])
    model = train_quality_model(docs, make_df(spark, LABEL_SCHEMA, []))
    assert score_quality(docs, model).first().score == 0.5
    assert score_quality(docs.limit(0), model).collect() == []
