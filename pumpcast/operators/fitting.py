"""Fit scalers and principal components.

A single aggregation over all steps computes counts, means and covariances. Scalers, components and reconstruction
errors are derived from these statistics, so no second pass over the data is needed. Spark ML is not used because
its scaler uses the sample standard deviation and its PCA does not center the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pumpcast.domain import CHANNELS, CHANNELS_WITH_IOB, SPLITS, InsulinAction
from pumpcast.functions.scaling import array_sql
from pumpcast.model.transforms import Moments, TrainStatistics
from pumpcast.operators.features import explode_steps
from pumpcast.sources.literals import create_dataframe

MAX_DATASETS = 1000


def feature_moments(
    windows: DataFrame, group_cols: Sequence[str], insulin: InsulinAction | None = None
) -> DataFrame:
    """Compute the channels' ``n``, ``covariance``, ``mean``, ``min`` and ``max`` over each group's context steps."""
    steps = explode_steps(windows.select(*group_cols, "x"), insulin)
    return _aggregate_moments(
        steps, group_cols, CHANNELS_WITH_IOB if insulin else CHANNELS
    )


def target_moments(windows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group moments of all target values as a single channel, separately from the context glucose."""
    return _aggregate_moments(
        windows.select(*group_cols, F.explode("y").alias("target")),
        group_cols,
        ["target"],
    )


def fit_statistics(
    windows: DataFrame, insulin: InsulinAction | None = None
) -> dict[int, TrainStatistics]:
    """Compute train split statistics per context length. The IOB channel is included only if ``insulin`` is set."""
    train_df = windows.filter(F.col("split_name") == "train")
    group_cols = ["context_len"]
    feature_stats = feature_moments(train_df, group_cols, insulin).withColumn(
        "role", F.lit("steps")
    )
    rows = _fetch(
        feature_stats.unionByName(
            target_moments(train_df, group_cols).withColumn("role", F.lit("targets"))
        )
    )
    moments = {(row.context_len, row.role): _moments_from_row(row) for row in rows}
    return {
        length: TrainStatistics(
            moments[length, "steps"],
            moments[length, "targets"],
            insulin or InsulinAction(),
        )
        for length in sorted({row.context_len for row in rows})
    }


def reconstruction_errors(
    windows: DataFrame, insulin: InsulinAction = InsulinAction()
) -> DataFrame:
    """Compute reconstruction MSE per split, component count and channel, using PCA fitted on the train split."""
    rows = _fetch(feature_moments(windows, ["context_len", "split_name"], insulin))
    moments_by_split = {
        (row.context_len, row.split_name): _moments_from_row(row) for row in rows
    }
    errors = (
        {
            "context_len": length,
            "split_name": split,
            "n_components": k,
            "channel": channel,
            "mse": mse,
        }
        for (length, split), moments in moments_by_split.items()
        if (length, "train") in moments_by_split
        for k in range(1, len(CHANNELS_WITH_IOB))
        for channel, mse in zip(
            CHANNELS_WITH_IOB,
            moments_by_split[length, "train"].reconstruction_error(moments, k),
        )
    )
    schema = "context_len int, split_name string, n_components int, channel string, mse double"
    return create_dataframe(windows.sparkSession, errors, schema)


def _aggregate_moments(
    df: DataFrame, group_cols: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    # Order each pair consistently so Spark computes symmetric covariance entries only once.
    covariances = [
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in channels for b in channels
    ]
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.expr(array_sql(covariances)).alias("covariance"),
        *(
            F.expr(array_sql([f"{stat}({name})" for name in channels])).alias(stat)
            for stat in ("mean", "min", "max")
        ),
    )


def _fetch(moments: DataFrame) -> list[Row]:
    rows = moments.take(len(SPLITS) * MAX_DATASETS + 1)
    if len(rows) > len(SPLITS) * MAX_DATASETS:
        raise ValueError(
            f"more than {MAX_DATASETS} context lengths; each length is meant to be a dataset"
        )
    return rows


def _moments_from_row(row: Row) -> Moments:
    """Build ``Moments``, zeroing the variance of constant channels so scaling does not amplify rounding errors."""
    is_varying = np.not_equal(row["min"], row["max"])
    covariance = np.reshape(row["covariance"], (len(is_varying), -1)) * np.outer(
        is_varying, is_varying
    )
    return Moments(row["n"], np.where(is_varying, row["mean"], row["min"]), covariance)
