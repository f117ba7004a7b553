"""Mix sources to target weights by hierarchical budget allocation, using only built-in DataFrame functions.

A token budget is allocated top-down over a tree of domains, languages and sources. Each node is capped at the capacity
of its leaves, and the excess is redistributed to its siblings by weight. It goes to the parent's siblings only once all
siblings are at capacity. Each leaf then samples its documents in a seeded order, epoch by epoch, up to its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint
from pumpcast.llm.lookups import lookup_join, unique_column_name

LEVELS = ("domain", "lang", "source")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and token budget for a data mixture.

    ``weights`` maps a node's path, such as ``("web",)`` or ``("web", "en")``, to its weight relative to its siblings.
    Unlisted nodes use ``default_weight``, and zero-weight nodes get no budget. ``domains`` maps sources to domains;
    unmapped sources use ``default_domain``. The budget is ``tokens`` if set, otherwise the fraction ``token_share``
    of the corpus. No source is read more than ``max_epochs`` times. The config is inlined into the query plan, which
    scales to a few thousand listed nodes.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    tokens: int | None = None
    token_share: float = 1.0
    max_epochs: float = 1.0
    default_weight: float = 1.0
    default_domain: str = "other"
    seed: int = 42

    def __post_init__(self) -> None:
        values = [
            *self.weights.values(),
            self.default_weight,
            self.max_epochs,
            self.token_share,
            self.tokens or 0,
        ]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )


def compute_leaf_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return ``n_docs``, ``n_tokens`` and the token ``budget`` for each ``domain``, ``lang`` and ``source``.

    The budgets sum to the configured budget or the total capacity of the positive-weight leaves, whichever is smaller.
    """
    return _allocate_budgets(_select_token_counts(docs, config, tokens), config)


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column | None = None,
    epoch: str = "epoch",
) -> DataFrame:
    """Sample ``docs`` according to ``config``, returning each row once per zero-based ``epoch`` that selects it.

    ``tokens`` is a document's token count and defaults to its word count; null or negative counts are treated as 0.
    Each leaf contributes the longest prefix of its epochs that fits its budget, so it falls short by less than one
    document. Leaves without tokens or budget contribute no rows. A null ``lang`` or ``source`` is treated as a regular
    value. Rows in a leaf with the same ``doc_id``, including null, are kept or dropped together. Text is shuffled only
    if there are too many leaves to broadcast, and no task sorts much more than the square root of a leaf's row count.
    """
    token_counts = checkpoint(_select_token_counts(docs, config, tokens))
    budget = F.col("budget")
    n_tokens = F.col("n_tokens")
    quota = F.struct(
        F.expr("budget div n_tokens").alias("epochs"),
        (budget % n_tokens).alias("rest"),
        (63 - F.floor(F.log2("n_docs") / 2)).cast("int").alias("shift"),
    )
    quotas = checkpoint(
        _allocate_budgets(token_counts, config)
        .filter(budget > 0)
        .select(_leaf_join_key().alias("key"), quota.alias("value"))
    )
    sampling_plans = quotas.join(
        _compute_sampling_cutoffs(token_counts, quotas, config), "key", "left"
    )
    sampling_plans = sampling_plans.select(
        "key", F.struct("value.epochs", "cutoff").alias("value")
    )

    plan_col = unique_column_name(docs, "_plan")
    docs_with_plan = lookup_join(
        docs,
        _leaf_join_key(domain_of(config)),
        sampling_plans,
        plan_col,
        F.col("doc_id"),
        _estimate_leaf_bytes(),
    )
    full_epochs = F.col(plan_col)["epochs"]
    cutoff = F.col(plan_col)["cutoff"]
    n_copies = full_epochs + F.when(
        _sampling_hash(config, full_epochs) < cutoff, 1
    ).otherwise(0)
    epoch_indices = F.when(
        n_copies > 0, F.sequence(F.lit(0), (n_copies - 1).cast("int"))
    )
    return docs_with_plan.withColumn(epoch, F.explode(epoch_indices)).drop(plan_col)


def domain_of(config: MixtureConfig) -> Column:
    """Map each row's ``source`` to its domain."""
    return _map_lookup(config.domains, F.col("source"), config.default_domain)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _select_token_counts(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    n_tokens = (
        word_count(F.col("text"))
        if tokens is None
        else F.greatest(tokens.cast("bigint"), F.lit(0))
    )
    return docs.select(
        domain_of(config).alias("domain"),
        "lang",
        "source",
        "doc_id",
        n_tokens.alias("n_tokens"),
    )


def _allocate_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the token budget top-down to the leaves. A node's children (one row each) are sorted in one task."""
    leaves = token_counts.groupBy(*LEVELS).agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    weights = [_node_weight(config, depth) for depth in range(1, len(LEVELS) + 1)]
    capacity = F.when(
        F.least(*weights) > 0, F.floor(F.col("n_tokens") * float(config.max_epochs))
    ).otherwise(0)
    leaves = checkpoint(leaves.withColumn("supply", capacity))
    total_budget = config.tokens
    if total_budget is None:
        total_budget = math.floor(
            config.token_share * (leaves.agg(F.sum("n_tokens")).first()[0] or 0)
        )

    parents = None
    for depth, weight in enumerate(weights, 1):
        agg_exprs = (
            F.sum(name).alias(name) for name in ("n_docs", "n_tokens", "supply")
        )
        nodes = (
            leaves.groupBy(*LEVELS[:depth]).agg(*agg_exprs)
            if depth < len(LEVELS)
            else leaves
        )
        nodes = nodes.withColumns(
            {"weight": weight, "parent": F.array(*LEVELS[: depth - 1])}
        )
        nodes = (
            nodes.withColumn("offered", F.lit(total_budget))
            if parents is None
            else nodes.join(parents, "parent")
        )
        nodes = _allocate_to_children(nodes, LEVELS[depth - 1])
        parents = nodes.select(
            F.array(*LEVELS[:depth]).alias("parent"), F.col("budget").alias("offered")
        )
    return nodes.select(*LEVELS, "n_docs", "n_tokens", "budget")


def _allocate_to_children(nodes: DataFrame, level_col: str) -> DataFrame:
    """Split each ``parent`` budget (``offered``) among its children by ``weight``, capped at their ``supply``.

    Children reach capacity in order of capacity-to-weight ratio, so cumulative sums identify the saturated ones. The
    others split the remaining budget into whole tokens by rounding the cumulative sums of their shares.
    """
    capacity = F.col("supply")
    weight = F.col("weight")
    parent_budget = F.col("offered")
    is_saturated = F.col("is_dry")
    ordered_window = Window.partitionBy("parent").orderBy(
        F.try_divide(capacity, weight), level_col
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_weight = F.sum(weight).over(full_window) - F.sum(weight).over(
        cumulative_window
    )
    saturation_budget = F.sum(capacity).over(
        cumulative_window
    ) + remaining_weight * F.try_divide(capacity, weight)
    nodes = nodes.withColumn(
        "is_dry", (capacity == 0) | (saturation_budget <= parent_budget)
    )

    remaining_budget = parent_budget - F.sum(
        F.when(is_saturated, capacity).otherwise(0)
    ).over(full_window)
    active_weight = F.when(is_saturated, 0.0).otherwise(weight)
    cumulative_share = F.round(
        remaining_budget
        * F.try_divide(
            F.sum(active_weight).over(cumulative_window),
            F.sum(active_weight).over(full_window),
        )
    )
    nodes = nodes.withColumn("reached", cumulative_share.cast("bigint"))
    share = F.col("reached") - F.lag("reached", 1, 0).over(ordered_window)
    return nodes.withColumn(
        "budget", F.when(is_saturated, capacity).otherwise(F.least(share, capacity))
    )


def _compute_sampling_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, config: MixtureConfig
) -> DataFrame:
    """For each leaf with a partial last epoch, return the sampling hash of the first document over budget.

    Hashes are bucketed by their leading bits. Token totals per bucket locate the bucket containing the cutoff, so
    only that bucket's documents need sorting.
    """
    hashed_docs = lookup_join(
        token_counts.withColumn("key", _leaf_join_key()),
        F.col("key"),
        quotas,
        "quota",
        F.col("doc_id"),
        _estimate_leaf_bytes(),
    )
    hashed_docs = hashed_docs.filter(F.col("quota.rest") > 0).withColumn(
        "draw", _sampling_hash(config, F.col("quota.epochs"))
    )
    hashed_docs = hashed_docs.select(
        "key",
        "draw",
        "n_tokens",
        "quota.rest",
        F.expr("shiftright(draw, quota.shift) AS slice"),
    )
    cutoff_buckets = _find_first_over_budget(hashed_docs, "slice").select(
        "key", F.struct("slice", "rest").alias("value")
    )
    candidates = lookup_join(
        hashed_docs,
        F.col("key"),
        cutoff_buckets,
        "last",
        F.col("draw"),
        _estimate_leaf_bytes(),
    )
    candidates = candidates.filter(F.col("slice") == F.col("last.slice")).withColumn(
        "rest", F.col("last.rest")
    )
    return _find_first_over_budget(candidates, "draw").select(
        "key", F.col("draw").alias("cutoff")
    )


def _find_first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
    """For each ``key``, find the first ``order_col`` value at which the cumulative token count exceeds ``rest``.

    In the result, ``rest`` is the budget remaining just before that value.
    """
    token_totals = df.groupBy("key", "rest", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("n_tokens")
    remaining_budgets = token_totals.withColumn(
        "rest", F.col("rest") - preceding_tokens
    )
    return remaining_budgets.filter(
        (F.col("rest") >= 0) & (F.col("rest") < F.col("n_tokens"))
    )


def _sampling_hash(config: MixtureConfig, epoch: Column) -> Column:
    """Return the seeded hash that orders documents within an epoch."""
    return F.xxhash64(F.lit(config.seed).cast("bigint"), epoch, "doc_id")


def _leaf_join_key(domain: Column | str = "domain") -> Column:
    """Build a null-safe join key from domain, language and source."""
    return F.array(domain, "lang", "source")


def _estimate_leaf_bytes() -> Column:
    return F.octet_length(F.array_join("key", "")) + 64


def _node_weight(config: MixtureConfig, depth: int) -> Column:
    weights = {
        path: float(weight)
        for path, weight in config.weights.items()
        if len(path) == depth
    }
    return _map_lookup(weights, F.array(*LEVELS[:depth]), float(config.default_weight))


def _map_lookup(mapping: Mapping, key: Column, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    entries = (
        F.lit(list(item) if isinstance(item, tuple) else item)
        for item in chain.from_iterable(mapping.items())
    )
    return F.coalesce(F.try_element_at(F.create_map(*entries), key), F.lit(default))
