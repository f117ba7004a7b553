import math
import random
import re
from collections import Counter, defaultdict
from itertools import count

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pumpcast.llm.mixing import MixtureConfig, compute_leaf_budgets, mix_sources
from pumpcast.llm.queries import RECIPE, source_mixture
from tests.compare import get_physical_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, make_df, read_sample, words


def draw(seed, epoch, doc_id):
    digest = 42
    for value in (seed, epoch, doc_id):
        digest = (
            digest
            if value is None
            else xxh64_intdigest(value.to_bytes(8, "little", signed=True), digest)
        )
    return digest - 2**64 * (digest >= 2**63)


def prefix(docs: list[tuple], budget: int, seed: int) -> list[tuple]:
    """Sample (id, size) pairs in hash order, epoch by epoch, until the next id's rows would exceed the budget."""
    sampled = []
    for epoch in count():
        if not budget:
            return sampled
        for doc_id in sorted(
            {row_id for row_id, _ in docs}, key=lambda row_id: draw(seed, epoch, row_id)
        ):
            sizes = [size for row_id, size in docs if row_id == doc_id]
            budget -= sum(sizes)
            if budget < 0:
                return sampled
            sampled += [(doc_id, epoch)] * len(sizes)


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        # w1's 20-token shortfall is reallocated entirely to its sibling.
        (
            240,
            {
                ("w1", "en"): 10,
                ("w2", "en"): 50,
                ("w2", "fr"): 60,
                ("b1", "en"): 80,
                ("c1", "en"): 40,
            },
        ),
        # The English shortfall goes to French first, and only then to the other domains in a 2:1 ratio.
        (
            1000,
            {
                ("w1", "en"): 10,
                ("w2", "en"): 90,
                ("w2", "fr"): 300,
                ("b1", "en"): 400,
                ("c1", "en"): 200,
            },
        ),
        (
            10**12,
            {
                ("w1", "en"): 10,
                ("w2", "en"): 90,
                ("w2", "fr"): 300,
                ("b1", "en"): 2000,
                ("c1", "en"): 2000,
            },
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, expected):
    sizes = [
        ("en", "w1", 5),
        ("en", "w2", 45),
        ("fr", "w2", 150),
        ("en", "b1", 1000),
        ("en", "c1", 1000),
    ]
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "", *leaf) for n, leaf in enumerate([*sizes, ("de", "w2", 999)])],
    )
    weights = {("web",): 3, ("books",): 2, ("web", "de"): 0}
    config = MixtureConfig(
        weights, {"w1": "web", "w2": "web", "b1": "books"}, tokens, max_epochs=2
    )
    budgets = {
        (row.source, row.lang): row.budget
        for row in compute_leaf_budgets(docs, config, F.col("n_chars")).collect()
    }
    assert budgets == expected | {("w2", "de"): 0}


def test_each_leaf_is_sampled_in_epoch_order_up_to_its_budget(spark, no_broadcasts):
    rng = random.Random(0)
    leaves = [("en", "hot")] * 30 + [
        ("en", "small"),
        (None, "hot"),
        ("en", None),
        (None, None),
    ]
    records = [(n, None, *rng.choice(leaves), rng.randrange(40)) for n in range(700)]
    records += [*records[:20], (None, None, "en", "small", 5)]
    records += [(900, None, "xx", "void", None), (901, None, "en", "hot", -4)]
    docs = make_df(spark, DOCUMENT_SCHEMA, records).withColumns(
        {"domain": F.lit(1), "_plan": F.lit(2), "key": F.lit(3)}
    )
    config = MixtureConfig(tokens=9001, max_epochs=2.5, seed=7)
    budgets = {
        (row.lang, row.source): row.budget
        for row in compute_leaf_budgets(docs, config, F.col("n_chars")).collect()
    }
    assert sum(budgets.values()) == 9001

    docs_by_leaf = defaultdict(list)
    for doc_id, _, lang, source, size in records:
        docs_by_leaf[lang, source].append((doc_id, max(size or 0, 0)))
    expected = Counter(
        sample
        for leaf, leaf_docs in docs_by_leaf.items()
        for sample in prefix(leaf_docs, budgets[leaf], 7)
    )
    mixed_df = mix_sources(docs, config, F.col("n_chars"))
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert Counter((row.doc_id, row.epoch) for row in mixed_df.collect()) == expected
    assert max(epoch for _, epoch in expected) == 2


def test_sample_mixture_matches_target_weights(spark, data_root):
    sizes = {
        doc["doc_id"]: len(words(doc["text"]))
        for doc in read_sample(f"{data_root}/sf0.1", "documents")
    }
    mixture_df = source_mixture(spark, f"{data_root}/sf0.1")
    domain_shares = Counter()
    assert not re.search("Python|Arrow|Exchange hash", get_physical_plan(mixture_df))
    for row in mixture_df.collect():
        assert row.n_tokens == sizes[row.doc_id] and row.epoch < RECIPE.max_epochs
        domain_shares[row.domain] += row.n_tokens / (
            RECIPE.token_share * sum(sizes.values())
        )
    assert domain_shares == pytest.approx(
        {"web": 0.5, "knowledge": 0.3, "books": 0.2}, rel=0.05
    )
    assert sum(domain_shares.values()) <= 1


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_negative_or_non_finite_weight(weight):
    with pytest.raises(ValueError, match="finite"):
        MixtureConfig({("web",): weight})
