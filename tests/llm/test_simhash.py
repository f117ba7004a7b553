import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pumpcast.llm.queries import near_duplicates
from pumpcast.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    compute_fingerprints,
    cluster_fingerprints,
)
from tests.compare import rows
from tests.llm.corpus import (
    classes,
    documents,
    make_df,
    generate_text,
    read_sample,
    simhash,
)


def are_close(a: int, b: int) -> bool:
    return (a ^ b).bit_count() <= 4


def flip_random_bits(rng, fingerprint: int, n_bits: int) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.none() | st.text("aBÉé \t\n\x0b\x1c\xa0\0😀", max_size=30), max_size=6)
)
def test_fingerprints_match_reference_implementation(texts):
    assert compute_fingerprints(pa.array(texts, pa.string()), 4).view(
        np.uint64
    ).tolist() == list(map(simhash, texts))


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 5), (10**7, 15), (10**10, 35), (10**12, 70)]
)
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(
    n_fingerprints, n_masks
):
    rng = random.Random(0)
    masks = block_masks(n_fingerprints, 4)
    assert len(masks) == n_masks
    assert all(
        any(not mask & bits for mask in masks)
        for bits in (flip_random_bits(rng, 0, 4) for _ in range(2000))
    )


def test_clustering_preserves_edges_in_skewed_buckets_and_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("pumpcast.llm.simhash._LINKS_PER_TASK", 400)
    monkeypatch.setattr("pumpcast.llm.simhash._MAX_PARTS", 4)
    rng, centre = random.Random(1), 0x9E3779B97F4A7C15
    fingerprints = [
        flip_random_bits(rng, centre, rng.randint(0, 6)) for _ in range(500)
    ] + [rng.getrandbits(64) for _ in range(200)]
    for n_bits in [4] * 20 + [5] + [4] * 20:
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], n_bits))
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    result = cluster_fingerprints(
        make_df(spark, "doc_id bigint, fingerprint bigint", enumerate(signed)),
        4,
        part_rows=40,
    )
    assert dict(result.select("doc_id", "component_id").collect()) == classes(
        dict(enumerate(fingerprints)), are_close
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: simhash(doc["text"])
        for doc in read_sample(sample_dir, "documents")
    }
    roots = classes(fingerprints, are_close)
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(near_duplicates(spark, sample_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 50_000)
    short_text = generate_text(2, 30)
    pairs = [
        (9, long_text),
        (4, f"{long_text.upper()} more"),
        (5, short_text),
        (5, short_text),
        (6, short_text),
        (7, None),
        (8, " "),
        (3, "x"),
    ]
    docs = documents(spark, [*pairs, (None, short_text)]).withColumns(
        {"_leading": F.lit(1), "row": F.lit(2)}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df.drop("text")) == [
        (doc_id, 1, 2) for doc_id in (None, 3, 4, 5, 7)
    ]
