"""Approximate percentiles using mergeable sketches, which avoids sorting each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return one row per group and ``percentile``, with the exact non-null count ``n_values`` and an ``estimate``.

    The estimate is an observed value whose rank error is at most about ``relative_error * n_values``.
    """
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in percentiles], round(1 / relative_error)
    )
    agg_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_values"), estimates.alias("estimate"))
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "estimate")
    return agg_df.select(*group_cols, "n_values", F.inline(pairs)).select(
        *group_cols, "percentile", "n_values", "estimate"
    )
