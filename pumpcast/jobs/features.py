"""Fit a variant's transforms on the train split, and save them with the transformed windows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pumpcast.domain import InsulinAction
from pumpcast.model.settings import Variant
from pumpcast.model.transforms import Transforms
from pumpcast.operators.features import prepare_features
from pumpcast.operators.fitting import fit_statistics
from pumpcast.sources.datasets import read_dataset, write_dataset
from pumpcast.sources.transforms import save_transforms


def fit_transforms(
    windows: DataFrame,
    variant: Variant,
    path: str,
    insulin: InsulinAction = InsulinAction(),
) -> dict[int, Transforms]:
    """Fit transforms on each context length's train split, save them to ``path`` and return them keyed by length."""
    stats_by_length = fit_statistics(windows, insulin if variant.uses_iob else None)
    save_transforms(windows.sparkSession, stats_by_length, [variant], path)
    return {
        length: stats.transforms(variant.uses_iob, variant.n_components)
        for length, stats in stats_by_length.items()
    }


def prepare_dataset(
    windows: DataFrame,
    variant: Variant,
    output: str,
    insulin: InsulinAction = InsulinAction(),
) -> DataFrame:
    """Write ``<output>/transforms`` and the model-ready ``<output>/windows``, and return the transformed windows."""
    transforms = fit_transforms(windows, variant, f"{output}/transforms", insulin)
    write_dataset(prepare_features(windows, transforms, variant), f"{output}/windows")
    return read_dataset(windows.sparkSession, f"{output}/windows")
