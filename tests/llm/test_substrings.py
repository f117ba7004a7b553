import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pumpcast.llm.queries import repeated_passages
from pumpcast.llm.substrings import remove_repeated_passages, window_lengths
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    documents,
    deduplicate_spans,
    generate_text,
    read_sample,
    words,
)


def test_window_lengths_double_up_to_window_size():
    assert (window_lengths(13, 4), window_lengths(16, 1), window_lengths(3, 4)) == (
        [4, 8, 13],
        [1, 2, 4, 8, 16],
        [3],
    )


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    pairs = [
        (doc["doc_id"], doc["text"]) for doc in read_sample(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for (_, text), (doc_id, retained_words) in zip(pairs, deduplicate_spans(pairs))
    ]
    result = repeated_passages(spark, sample_dir)
    assert sorted(result.collect()) == sorted(expected)
    assert get_physical_plan(result).count("ReusedExchange") == 3


@pytest.mark.parametrize(("window", "first_words"), [(13, 4), (5, 2)])
def test_small_vocabulary_and_edge_case_rows(spark, window, first_words):
    rng = random.Random(window)
    vocabulary = ["a", "é\xa0"] if window == 13 else list("abcdeA")
    pairs = [
        (i - 40, " ".join(rng.choices(vocabulary, k=rng.randrange(60))))
        for i in range(90)
    ]
    long_text = generate_text(0, 60_000)
    pairs += [
        (100, long_text),
        (100, long_text),
        (101, f"new {long_text}"),
        (None, long_text),
        (None, "x " * 40),
        (102, None),
        (103, ""),
    ]
    pairs += [(2**63 - 2, "z " * 50), (-(2**63), "z " * 30), (200, "z " * 40)]
    result = remove_repeated_passages(
        documents(spark, pairs), window, False, first_words, chunk_bytes=150_000
    )
    expected = Counter(
        (doc_id, " ".join(retained_words))
        for doc_id, retained_words in deduplicate_spans(pairs, window)
    )
    assert Counter(row[:2] for row in result.collect()) == expected


def test_rows_with_same_id_are_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(spark, [(None, f"{generate_text(0, 20)} {n}") for n in range(400)])
    result = remove_repeated_passages(docs, chunk_bytes=1000)
    partition_stats = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("n_removed"))
        .collect()
    )
    assert all(
        n_rows < 200 and n_removed == 0 for _, n_rows, n_removed in partition_stats
    )


def test_reports_removed_spans_and_preserves_whitespace_and_extra_columns(spark):
    pairs = [
        (1, " a b  c\na b c "),
        (2, "x\ty a\nb c\nz\n\nw a b c\n"),
        (3, None),
        (4, "a b c"),
    ]
    extra_cols = {
        "chunk": F.array(F.lit(7)),
        "n_words": F.lit("old"),
        "c0": F.create_map(F.lit("k"), F.lit(1)),
    }
    result = remove_repeated_passages(
        documents(spark, pairs).withColumns(extra_cols), 3
    )
    assert result.columns == [
        "doc_id",
        "text",
        "chunk",
        "c0",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert sorted(result.collect()) == [
        (1, " a b  c\na b c ", [7], {"k": 1}, 6, 0, []),
        (2, "x\ty z\n\nw", [7], {"k": 1}, 10, 6, [(2, 3), (7, 3)]),
        (3, None, [7], {"k": 1}, 0, 0, []),
        (4, "", [7], {"k": 1}, 3, 3, [(0, 3)]),
    ]
