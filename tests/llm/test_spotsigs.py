import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pumpcast.llm import spotsigs
from pumpcast.llm.spotsigs import (
    ANCHOR_WORDS,
    fingerprint_documents,
    likeness,
    cluster_documents,
    spot_signatures,
)
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import classes, documents, make_df, generate_text, read_sample


def chains(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    signatures, next_words = set(), ()
    for word in reversed(tokens):
        if word in ANCHOR_WORDS:
            signatures.add((word, *next_words))
        else:
            next_words = (word, *next_words[:1])
    for span in (
        list(run)
        for is_anchor, run in groupby(tokens, ANCHOR_WORDS.__contains__)
        if not is_anchor
    ):
        if len(span) >= min(spotsigs.LONG_SPAN_LENGTH, len(tokens) / 2):
            signatures.update(tuple(span[i : i + 3]) for i in range(len(span)))
    return signatures


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


def test_signatures_combine_anchors_with_following_content_words(spark):
    def hash_chains(*word_chains):
        return F.sort_array(
            F.array(*(F.xxhash64(*map(F.lit, chain.split())) for chain in word_chains))
        )

    text = F.lit("At a rally, the Campaign began: quietly.")
    cases = [
        (
            spot_signatures(text),
            hash_chains("at rally campaign", "a rally campaign", "the campaign began"),
        ),
        (spot_signatures(text, ["the"], chain=1, distance=2), hash_chains("the began")),
        (spot_signatures(F.lit("好天气")), hash_chains("好 天 气", "天 气", "气")),
        (spot_signatures(F.lit("?!")), hash_chains("?!")),
    ]
    assert all(
        spark.range(1)
        .select(*(actual == expected for actual, expected in cases))
        .first()
    )


def test_long_spans_next_to_anchors_still_produce_signatures(spark):
    def make_span(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    prose = f"{generate_text(0, 60)} "
    cases = [
        (f"{make_span('x', 40)} the end", make_span("x", 40), 40 / 41),
        (f"{make_span('x', 40)} the end", f"{make_span('y', 40)} the end", 1 / 81),
        (
            f"{make_span('x', 20)} of {make_span('y', 20)} of {make_span('z', 20)}",
            make_span("y", 20),
            20 / 62,
        ),
        ("好天气 the end", "好天气", 3 / 4),
        (prose + make_span("x", 16), prose + make_span("x", 2), 20 / 36),
        (prose + make_span("x", 15), prose + make_span("x", 2), 1),
    ]
    pairs = make_df(
        spark,
        "a string, b string, expected double",
        [(a, b, float(similarity)) for a, b, similarity in cases],
    )
    actual, expected = zip(
        *pairs.select(
            likeness(*map(spot_signatures, (pairs.a, pairs.b))), "expected"
        ).collect()
    )
    assert actual == pytest.approx(expected)


def test_similarity_matches_jaccard_and_prunes_only_below_threshold(spark):
    base = generate_text(0, 300)
    texts = [
        base,
        base.upper(),
        base[:1500],
        base[:800],
        base + generate_text(1, 60),
        generate_text(2, 300),
        "the " * 20_000,
        "",
        None,
    ]
    pairs = [(a, b) for a in texts for b in texts]
    pairs_df = make_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    for col_name in "ab":
        pairs_df = fingerprint_documents(pairs_df, col_name, col_name)
    result = pairs_df.select(
        "n", *(likeness(F.col("a"), F.col("b"), threshold) for threshold in (0, 0.8, 1))
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    for n, *actual in result.collect():
        similarity = jaccard(*map(chains, pairs[n]))
        assert actual == pytest.approx(
            [similarity, similarity * (similarity >= 0.8), float(similarity == 1)]
        )


def test_clusters_match_brute_force(spark, data_root):
    pairs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample(f"{data_root}/sf0.001", "documents")
    ]
    base = generate_text(0, 400).split()
    pairs += [
        (1000 + n, f"{' '.join(base[:200])} {generate_text(n + 1, 6)}")
        for n in range(40)
    ]
    pairs += [(2000 - n, " ".join(base[15 * n : 15 * n + 200])) for n in range(1, 5)]
    pairs += [(3000, None), (3001, ""), (3001, "")]
    expected = classes(
        {doc_id: chains(text) for doc_id, text in pairs},
        lambda a, b: jaccard(a, b) >= 0.8,
    )
    assert expected[1996] == 1000
    result = cluster_documents(
        documents(spark, [*pairs, (None, "")]).withColumn("signatures", F.lit(0))
    )
    assert rows(result) == [
        (None, None),
        *sorted((doc_id, expected[doc_id]) for doc_id, _ in pairs),
    ]


def test_large_clusters_in_one_bucket_avoid_quadratic_comparisons(spark, monkeypatch):
    bases = [generate_text(seed, 150) for seed in (1, 2)]
    pairs = [
        (0, generate_text(3, 150)),
        *((n, f"{bases[n % 2]} {generate_text(10 + n, 6)}") for n in range(1, 401)),
    ]
    candidate_counts = []
    original_compare = spotsigs._compared

    def count_and_compare(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_compare(candidates, *args)

    monkeypatch.setattr(
        spotsigs,
        "_postings",
        lambda sets, threshold: sets.select("node", F.lit(0).alias("bucket")),
    )
    monkeypatch.setattr(spotsigs, "_compared", count_and_compare)
    assert rows(cluster_documents(documents(spark, pairs))) == [
        (0, 0),
        *((n, 2 - n % 2) for n in range(1, 401)),
    ]
    assert sum(candidate_counts) < 3 * len(pairs)


def test_empty_input(spark):
    assert cluster_documents(documents(spark, [])).collect() == []
