"""Join and union helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint

MAX_BROADCAST_ROWS = 200_000


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, because rows with a null patient ID are treated as one patient."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and apply ``broadcast_by_row_count``, checkpointing first so it is computed only once."""
    checkpointed_df = checkpoint(df)
    return broadcast_by_row_count(checkpointed_df, checkpointed_df.count())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
