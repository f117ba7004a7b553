"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in DataFrame functions.

Stopwords indicate natural-language prose, so the content words that follow them characterize an article rather than
the menus and lists around it. Documents are compared by the Jaccard similarity of their signature sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint
from pumpcast.llm.components import connected_components
from pumpcast.llm.lookups import lookup_join, salted_lookup_join
from pumpcast.operators.joins import union_all

# The most common function words in each language.
_STOPWORDS = {
    "de": "auf das dem den der die ein eine für im in ist mit nicht sich sind und von war zu",
    "en": "a an and are as at be by for from has have in is it of on or that the this to was were will with",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
ANCHOR_WORDS = frozenset(" ".join(_STOPWORDS.values()).split())
NEAR_DUPLICATE_THRESHOLD = 0.8
# Prose in the languages above rarely has this many consecutive words without an anchor.
LONG_SPAN_LENGTH = 16

# Chinese and Japanese do not separate words with spaces, so each character is treated as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]]+|[{_CJK_RANGES}]"
_EPSILON = 1e-9
# Buckets over this size get another leader, as long as the last round pruned this fraction of the hot-bucket pairs.
_HOT_BUCKET_THRESHOLD = 32
_MIN_USEFUL_FRACTION = 0.1


def spot_signatures(
    text: Column,
    anchors: Collection[str] = ANCHOR_WORDS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted set of 64-bit signatures of a text, ignoring case and punctuation.

    A signature hashes an anchor with the next ``chain`` content words at a stride of ``distance``, or fewer near the
    end. In an anchor-free span of at least ``LONG_SPAN_LENGTH`` words or half of the text, every word starts a chain
    within the span, so lists and passages in any language are covered. Text with symbols but no words yields one
    signature, and blank or null text yields none.
    """
    anchors = sorted(anchors)

    def hash_chain(head: Column, content_words: Column, start: Column) -> Column:
        return F.xxhash64(
            head,
            *(
                F.get(content_words, start + (step * distance - 1))
                for step in range(1, chain + 1)
            ),
        )

    def hash_anchor_chains(words: Column, anchor_positions: Column) -> Column:
        return _let(
            F.filter(words, lambda word: ~word.isin(anchors)),
            # The n-th anchor, at word index ``pos``, is preceded by ``pos - n`` content words.
            lambda content_words: F.transform(
                anchor_positions,
                lambda pos, n: hash_chain(words[pos], content_words, pos - n),
            ),
        )

    def hash_span_chains(span: Column) -> Column:
        return F.transform(span, lambda word, pos: hash_chain(word, span, pos + 1))

    def hash_long_spans(words: Column, anchor_positions: Column) -> Column:
        def slice_long_span(end: Column, n: Column) -> Column:
            start = F.coalesce(F.get(anchor_positions, n - 1) + 1, F.lit(0))
            length = end - start
            return F.when(
                (length >= LONG_SPAN_LENGTH) | (2 * length >= F.size(words)),
                F.slice(words, start + 1, length),
            )

        spans = F.array_compact(
            F.transform(
                F.array_append(anchor_positions, F.size(words)), slice_long_span
            )
        )
        return F.flatten(F.transform(spans, hash_span_chains))

    def build_signatures(words: Column) -> Column:
        signatures = _let(
            F.array_compact(
                F.transform(words, lambda word, pos: F.when(word.isin(anchors), pos))
            ),
            lambda anchor_positions: F.concat(
                hash_anchor_chains(words, anchor_positions),
                hash_long_spans(words, anchor_positions),
            ),
        )
        return (
            F.when(F.size(words) > 0, signatures)
            .when(text.rlike(r"\S"), F.array(F.xxhash64(text)))
            .otherwise(F.array())
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return F.sort_array(F.array_distinct(_let(words, build_signatures)))


def signatures_to_hex(signatures: Column) -> Column:
    """Format the signatures as a space-separated hexadecimal string."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Return the length partition for a set size. Only sets in equal or adjacent partitions can reach ``threshold``."""
    if threshold >= 1:
        return size.cast("bigint")
    return F.floor(
        F.log(1 / max(threshold, _EPSILON) + _EPSILON, F.greatest(size, F.lit(1)))
    )


def likeness(a: Column, b: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``. Two empty sets score 1.

    The intersection is skipped when the length partitions or set sizes rule out reaching the threshold.
    """
    sizes = F.size(a), F.size(b)
    too_far_apart = (
        F.abs(
            length_partition(sizes[0], threshold)
            - length_partition(sizes[1], threshold)
        )
        > 1
    )

    def compute_jaccard(intersection_size: Column) -> Column:
        similarity = intersection_size / (sizes[0] + sizes[1] - intersection_size)
        return F.when(similarity >= threshold, similarity).otherwise(0.0)

    return (
        F.when(a == b, 1.0)
        .when(too_far_apart | (F.least(*sizes) / F.greatest(*sizes) < threshold), 0.0)
        .otherwise(_let(F.size(F.array_intersect(a, b)), compute_jaccard))
    )


def fingerprint_documents(
    docs: DataFrame, text: str = "text", name: str = "signatures"
) -> DataFrame:
    """Add a column with the ``spot_signatures`` of each row's full text."""
    return docs.withColumn(name, spot_signatures(F.col(text)))


def cluster_documents(
    docs: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Documents share an edge if their similarity is at least ``threshold``. Identical signature sets, including empty
    ones, are deduplicated first. Other sets become candidate pairs only if they share one of their rarest signatures
    and a length partition. Buckets are first compared against leaders, which separates out large groups of near
    duplicates. Only the sets outside a cell's largest class are then compared with the rest of that cell.
    Duplicate rows are preserved. A row with a null id has no edges and a null class.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    fingerprinted = fingerprint_documents(docs.select("doc_id", "text"))
    digest = F.unhex(F.sha2(signatures_to_hex(F.col("signatures")), 256))
    fingerprinted = checkpoint(
        fingerprinted.select("doc_id", "signatures", digest.alias("digest"))
    )
    sets = checkpoint(
        fingerprinted.filter(F.col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("signatures").alias("signatures"))
    )

    leader_edges, cells = _cluster_by_leader(
        _postings(sets, threshold), sets, threshold
    )
    initial_classes = connected_components(leader_edges)
    cross_class_edges = _compared(
        _find_cross_class_pairs(cells, initial_classes), sets, threshold
    ).select("a", "b")
    classes = connected_components(
        initial_classes.toDF("a", "b").union(cross_class_edges)
    )

    class_lookup = (
        sets.join(classes, "node", "left")
        .select("digest", F.coalesce("root", "node"))
        .toDF("key", "value")
    )
    clustered = lookup_join(
        fingerprinted.drop("signatures"),
        F.col("digest"),
        class_lookup,
        "class_id",
        spread=F.col("doc_id"),
    )
    return clustered.select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"),
    )


def _postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set under enough of its rarest signatures that any similar set shares one (prefix filtering)."""
    exploded = sets.select("node", F.explode("signatures").alias("signature"))
    counts = exploded.groupBy(F.col("signature").alias("key")).agg(
        F.count("*").alias("value")
    )
    with_counts = lookup_join(
        exploded,
        F.col("signature"),
        counts.filter(F.col("value") > 1),
        "n_sets",
        spread=F.col("node"),
    )
    ranked = with_counts.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n_sets", "signature"))).alias("rarest")
    )
    size = F.size("rarest")
    prefix = F.slice(
        "rarest", 1, (size - F.ceil(threshold * size - _EPSILON) + 1).cast("int")
    )
    shared_signatures = ranked.select(
        "node", length_partition(size, threshold).alias("own"), F.inline(prefix)
    ).dropna()
    buckets = (F.xxhash64("signature", F.col("own") + offset) for offset in (0, 1))
    return shared_signatures.select(
        "node", F.explode(F.array(*buckets)).alias("bucket")
    )


def _cluster_by_leader(
    postings: DataFrame, sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return edges to leaders, and ``(cell, node)`` rows in which the endpoints of any other edge share a cell.

    Jaccard distance is a metric, so a set that matches a leader can only match sets within twice the maximum distance
    of that leader. Together these form a cell, and the leader's matches are removed from the bucket. Whatever remains
    of a bucket after the last iteration also forms a cell.
    """
    cell_threshold = 2 * threshold - 1 - _EPSILON
    is_match = F.col("likeness") >= threshold
    remaining = checkpoint(postings)
    edges = []
    cells = []
    n_pairs = math.inf
    for iteration in count():
        # A pseudo-randomly sampled leader most likely belongs to the largest group of near duplicates.
        sampled_leader = F.min_by("node", F.xxhash64(F.lit(iteration), "node")).alias(
            "value"
        )
        leaders = remaining.groupBy(F.col("bucket").alias("key")).agg(
            sampled_leader, F.count("*").alias("n")
        )
        leaders = leaders.filter(
            F.col("n") > (_HOT_BUCKET_THRESHOLD if iteration else 1)
        )
        prev_n_pairs = n_pairs
        n_pairs = (
            leaders.filter(F.col("n") > _HOT_BUCKET_THRESHOLD)
            .agg(F.sum(F.col("n") ** 2))
            .first()[0]
            or 0
        )
        if iteration and not 0 < n_pairs <= (1 - _MIN_USEFUL_FRACTION) * prev_n_pairs:
            break
        with_leader = lookup_join(
            remaining, F.col("bucket"), leaders, "leader", spread=F.col("node")
        )
        similarities = _compared(
            with_leader.select("node", "leader"), sets, cell_threshold
        )
        similarities = similarities.select(
            F.array("a", "b").alias("key"), F.col("likeness").alias("value")
        )
        pair_key = F.when(
            F.col("leader").isNotNull(),
            F.array(F.greatest("node", "leader"), F.least("node", "leader")),
        )
        scored = lookup_join(
            with_leader, pair_key, similarities, "likeness", spread=F.col("bucket")
        )
        similarity = F.when(F.col("node") == F.col("leader"), 1.0).otherwise(
            F.coalesce("likeness", F.lit(-1.0))
        )
        scored = checkpoint(scored.withColumn("likeness", similarity))
        edges.append(scored.filter(is_match).select("node", "leader"))
        cell = F.xxhash64(F.lit(iteration), "bucket").alias("bucket")
        cells.append(
            scored.filter(F.col("likeness") >= cell_threshold).select(cell, "node")
        )
        remaining = scored.filter(~is_match).select("bucket", "node")
    return union_all(edges).toDF("a", "b"), union_all([*cells, remaining]).toDF(
        "cell", "node"
    )


def _find_cross_class_pairs(cells: DataFrame, classes: DataFrame) -> DataFrame:
    """Return pairs of sets that share a cell but not yet a class, without self-joining the cell's largest class."""
    members = lookup_join(
        cells, F.col("node"), classes.toDF("key", "value"), "root", spread=F.col("cell")
    )
    members = checkpoint(members.withColumn("root", F.coalesce("root", "node")))
    class_sizes = members.groupBy(F.col("cell").alias("key"), "root").count()
    largest_classes = class_sizes.groupBy("key").agg(
        F.max_by("root", "count").alias("value"), F.count("*").alias("n")
    )
    members = lookup_join(
        members,
        F.col("cell"),
        largest_classes.filter(F.col("n") > 1),
        "largest",
        spread=F.col("node"),
    )
    members = checkpoint(members.filter(F.col("largest").isNotNull()))
    minority_members = members.filter(F.col("root") != F.col("largest"))
    minority_members = minority_members.select(
        F.col("cell").alias("key"), F.struct("node", "root").alias("value")
    )
    candidate_pairs = salted_lookup_join(
        members, F.col("cell"), minority_members, "other", spread=F.col("node")
    )
    return candidate_pairs.filter(F.col("root") != F.col("other.root")).select(
        "node", "other.node"
    )


def _compared(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs whose ``likeness`` is at least ``threshold``, with the larger id as ``a``."""
    pairs = pairs.toDF("a", "b").filter(F.col("a") != F.col("b"))
    pairs = pairs.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    signature_lookup = sets.select("node", "signatures").toDF("key", "value")
    for side in ("a", "b"):
        pairs = salted_lookup_join(
            checkpoint(pairs),
            F.col(side),
            signature_lookup,
            f"set_{side}",
            spread=F.struct("a", "b"),
        )
    # Using explode stops Spark from computing the intersection once for the filter and again for the projection.
    passing_scores = F.filter(
        F.array(likeness(F.col("set_a"), F.col("set_b"), threshold)),
        lambda score: score >= threshold,
    )
    return pairs.select("a", "b", F.explode(passing_scores).alias("likeness"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
