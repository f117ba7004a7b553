"""Main text extraction from web pages by equivalence-class template inference (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often on every page of its host, so tokens are grouped by
occurrence vector. A frequent class is valid if its tokens have a consistent order and it nests properly within other
classes. The valid classes form the template, and the article is found in the slots between them.

An occurrence vector has one element per page of the host, so it is never materialised. It is fingerprinted by a sum
of hashes, which Spark aggregates on the map side. No step collects all pages of a host.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint, ship_package
from pumpcast.llm.lookups import lookup_join, unique_column_name
from pumpcast.llm.markup import Page
from pumpcast.llm.slots import main_text
from pumpcast.llm.urls import url_host

# Minimum fraction of a class's pages that must agree on its token order and placement.
_MIN_AGREEMENT = 0.9
_PLACEMENT_DDL = "array<struct<class_id: bigint, parent_id: bigint, position: int, tokens: array<bigint>>>"
_PLACEMENT_TYPE = pa.list_(
    pa.struct(
        {
            "class_id": pa.int64(),
            "parent_id": pa.int64(),
            "position": pa.int32(),
            "tokens": pa.list_(pa.int64()),
        }
    )
)


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_support: float = 0.3
) -> DataFrame:
    """Infer templates from ``pages`` (``url``, ``html``), returning the valid ``classes`` of each ``host`` with any.

    Each class lists its ``tokens`` in order and follows tag number ``position`` of class ``parent_id``, if any. It
    must contain a tag and occur on at least ``min_pages`` pages and a ``min_support`` fraction of the host's pages.
    That fraction also caps the template at a few times the host's average page size. Pages with no host or no text
    are skipped.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("array<bigint>")
    def tokenize(html: pa.Array) -> pa.Array:
        return pa.array(
            (
                page.tokens if page.blocks else []
                for page in map(Page, _iter_decoded_html(html))
            ),
            pa.list_(pa.int64()),
        )

    @F.arrow_udf(_PLACEMENT_DDL)
    def compute_placements(tokens: pa.Array, classes: pa.Array) -> pa.Array:
        return pa.array(
            map(
                place_classes,
                map(_to_int_list, tokens),
                map(_to_nested_int_list, classes),
            ),
            _PLACEMENT_TYPE,
        )

    with_host_df = pages.select(
        url_host(F.col("url")).alias("host"), "url", "html"
    ).filter(F.col("host") != "")
    tokenized_df = checkpoint(
        with_host_df.select(
            "host",
            F.xxhash64("url", "html").alias("page"),
            tokenize("html").alias("tokens"),
        )
    )
    candidates_df = _find_frequent_classes(tokenized_df, min_pages, min_support)
    placements_df = (
        lookup_join(
            tokenized_df,
            F.col("host"),
            candidates_df,
            "classes",
            F.col("page"),
            _estimate_bytes(F.flatten("value")),
        )
        .filter(F.col("classes").isNotNull())
        .select("host", F.inline(compute_placements("tokens", "classes")))
    )
    placement = F.struct("class_id", "parent_id", "position", "tokens")
    valid_df = (
        placements_df.groupBy("host", "class_id", placement.alias("placement"))
        .count()
        .groupBy("host", "class_id")
        .agg(
            F.max_by("placement", "count").alias("placement"),
            (F.max("count") / F.sum("count")).alias("agreement"),
        )
        .filter(
            (F.col("agreement") >= _MIN_AGREEMENT)
            & F.col("placement.tokens").isNotNull()
        )
    )

    def clear_invalid_parent(token_class: Column) -> Column:
        has_valid_parent = F.array_contains(
            F.col("classes.class_id"), token_class["parent_id"]
        )
        return token_class.withField(
            "parent_id", F.when(has_valid_parent, token_class["parent_id"])
        ).withField("position", F.when(has_valid_parent, token_class["position"]))

    templates = valid_df.groupBy("host").agg(
        F.sort_array(F.collect_list("placement")).alias("classes")
    )
    return templates.withColumn("classes", F.transform("classes", clear_invalid_parent))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's article as ``text``, one block per line, with entities decoded and whitespace collapsed.

    If ``templates`` is omitted, it is inferred from ``pages``. No rows are dropped. Null or empty ``html`` yields
    empty text, and extraction falls back to the page's own markup if it has no host or template.
    """
    ship_package(pages.sparkSession)
    templates = infer_templates(pages) if templates is None else templates

    @F.arrow_udf("string")
    def extract(html: pa.Array, template_tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(
                main_text,
                map(Page, _iter_decoded_html(html)),
                map(set, map(_to_int_list, template_tokens)),
            ),
            pa.string(),
        )

    boilerplate_tokens = F.filter(
        F.flatten("classes.tokens"), lambda token: token % 4 != 0
    )
    lookup_df = templates.select(
        F.col("host").alias("key"), boilerplate_tokens.alias("value")
    )
    tokens_col = unique_column_name(pages, "_fixed")
    lookup_df = lookup_df.filter(F.size("value") > 0)
    joined_df = lookup_join(
        pages,
        url_host(F.col("url")),
        lookup_df,
        tokens_col,
        F.struct("url", "html"),
        _estimate_bytes(F.col("value")),
    )
    return joined_df.withColumn("text", extract("html", tokens_col)).drop(tokens_col)


def place_classes(tokens: list[int], classes: list[list[int]]) -> list[tuple]:
    """Return (class id, parent id, number of preceding parent tags, token order) for each class on a page.

    A class's id is its smallest token. Its token order is None if it is inconsistent within the page, or if its tags
    interleave with those of a class that was opened earlier.
    """
    token_to_class = dict(
        chain.from_iterable(
            dict.fromkeys(members, min(members)).items() for members in classes
        )
    )
    sizes = {min(members): len(members) for members in classes}
    occurrences: dict[int, list[int]] = {}
    for token in tokens:
        if token in token_to_class:
            occurrences.setdefault(token_to_class[token], []).append(token)
    orders = {
        class_id: seen[: sizes[class_id]] for class_id, seen in occurrences.items()
    }
    orders = {
        class_id: order
        for class_id, order in orders.items()
        if occurrences[class_id]
        == order * (len(occurrences[class_id]) // sizes[class_id])
    }
    n_tags = {
        class_id: sum(token % 2 == 0 for token in order)
        for class_id, order in orders.items()
    }

    placements = {}
    stack = []
    tags_seen = dict.fromkeys(orders, 0)
    for class_id in [token_to_class.get(token) for token in tokens if token % 2 == 0]:
        if class_id not in orders:
            continue
        if tags_seen[class_id] == 0:
            placements.setdefault(
                class_id, (stack[-1], tags_seen[stack[-1]]) if stack else (None, None)
            )
            stack.append(class_id)
        while stack[-1] != class_id:
            del orders[stack.pop()]
        tags_seen[class_id] = (tags_seen[class_id] + 1) % n_tags[class_id]
        if tags_seen[class_id] == 0:
            stack.pop()
    return [
        (
            (class_id, *placements[class_id], orders[class_id])
            if class_id in orders
            else (class_id, None, None, None)
        )
        for class_id in occurrences
    ]


def _find_frequent_classes(
    tokenized_df: DataFrame, min_pages: int, min_support: float
) -> DataFrame:
    """Return a lookup table from host (``key``) to the token lists of its frequent equivalence classes (``value``)."""
    # Emit one row per token occurrence, plus one per distinct token on the page for counting pages.
    exploded_df = tokenized_df.select(
        "host",
        "page",
        F.size("tokens").alias("n"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))),
    )
    is_occurrence = F.col("pos") < F.col("n")
    hash_parts = F.shiftright("page", 36), F.shiftright(F.shiftleft("page", 28), 36)
    fingerprint = F.array(*(F.sum(F.when(is_occurrence, part)) for part in hash_parts))
    token_stats_df = (
        exploded_df.groupBy("host", F.col("col").alias("token"))
        .agg(fingerprint.alias("vector"), F.count_if(~is_occurrence).alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    page_counts_df = (
        tokenized_df.filter(F.size("tokens") > 0)
        .groupBy(F.col("host").alias("key"))
        .agg(F.count("*").alias("value"))
    )
    joined_df = lookup_join(
        checkpoint(token_stats_df),
        F.col("host"),
        page_counts_df,
        "host_pages",
        F.col("token"),
        F.octet_length("key"),
    )
    return (
        joined_df.filter(F.col("n_pages") >= min_support * F.col("host_pages"))
        .groupBy("host", "vector", "n_pages")
        .agg(F.collect_list("token").alias("tokens"))
        .filter(F.exists("tokens", lambda token: token % 2 == 0))
        .groupBy(F.col("host").alias("key"))
        .agg(F.collect_list("tokens").alias("value"))
    )


def _estimate_bytes(tokens: Column) -> Column:
    return F.octet_length("key") + 16 * F.size(tokens)


def _iter_decoded_html(html: pa.Array) -> Iterator[str]:
    return (
        (page.as_py() or b"").decode(errors="replace")
        for page in html.cast(pa.large_binary())
    )


def _to_int_list(cell: pa.ListScalar) -> list[int]:
    return cell.values.to_numpy().tolist() if cell.is_valid else []


def _to_nested_int_list(cell: pa.ListScalar) -> list[list[int]]:
    return [_to_int_list(inner) for inner in cell.values] if cell.is_valid else []
