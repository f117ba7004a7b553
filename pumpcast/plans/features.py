"""Fit and apply feature transforms for the archived datasets. All transforms are fitted on the train split only."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.cluster import resolve_output_dir
from pumpcast.domain import InsulinAction
from pumpcast.jobs.features import fit_transforms, prepare_dataset
from pumpcast.model.settings import VARIANTS, Variant
from pumpcast.operators.features import (
    explode_steps,
    input_columns,
    model_inputs,
    prepare_steps,
)
from pumpcast.operators.fitting import fit_statistics, reconstruction_errors
from pumpcast.sources.catalog import read_table
from pumpcast.sources.datasets import select_windows
from pumpcast.sources.models import ModelStore
from pumpcast.sources.transforms import (
    list_components,
    list_scalers,
    read_transforms,
    save_transforms,
)

_STEP_COLUMNS = ("window_id", "step_no", "context_len", "split_name")


def fit_scalers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the mean and standard deviation of each channel, insulin on board and the targets."""
    return list_scalers(_fit_and_reload(spark, data_dir, output, "iob")).drop(
        "variant_name"
    )


def fit_pca(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit and save the principal components for the two PCA variants."""
    return list_components(
        _fit_and_reload(spark, data_dir, output, "pca", "rope_iob_pca")
    )


def standardize_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the scalers and standardised windows. Return one row per step, with targets numbered after the context."""
    windows = prepare_dataset(
        _read_window_archive(spark, data_dir),
        VARIANTS["baseline"],
        resolve_output_dir(spark, output),
    )
    windows = windows.select("window_id", "context_len", "split_name", "x", "y")
    targets = windows.select("*", F.posexplode("y").alias("ahead", "glucose"))
    targets = targets.withColumn(
        "step_no", F.col("context_len") + F.col("ahead")
    ).select(*_STEP_COLUMNS, "glucose")
    return targets.unionByName(
        explode_steps(windows.drop("y")), allowMissingColumns=True
    )


def prepare_features_iob(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    insulin: InsulinAction = InsulinAction(),
) -> DataFrame:
    """Add insulin on board to every context step as a fifth channel, and standardise all five."""
    steps = _prepared_steps(spark, data_dir, output, VARIANTS["iob"], insulin)
    return steps.select(
        "window_id", "step_no", "iob_units", *input_columns(VARIANTS["iob"])
    )


def prepare_features_pca(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_components: int | None = 2,
) -> DataFrame:
    """Apply PCA to each standardised context step. ``n_components=None`` skips PCA and keeps the four channels."""
    variant = replace(VARIANTS["pca"], n_components=n_components)
    return _prepared_steps(spark, data_dir, output, variant).select(
        *_STEP_COLUMNS, *input_columns(variant)
    )


def prepare_features_iob_pca(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the combined variant's inputs: add insulin on board, standardise, then apply three-component PCA."""
    variant = VARIANTS["rope_iob_pca"]
    return _prepared_steps(spark, data_dir, output, variant).select(
        *_STEP_COLUMNS, *input_columns(variant)
    )


def prepare_training_tensors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    variant: Variant = VARIANTS["iob"],
) -> DataFrame:
    """Write a variant's model inputs and scaled targets, one row per window, for use by any trainer."""
    prepared_windows = prepare_dataset(
        _read_window_archive(spark, data_dir),
        variant,
        resolve_output_dir(spark, output),
    )
    return prepared_windows.select("window_id", "context_len", "split_name", "x", "y")


def pca_information_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reconstruction error per channel and split for one to four components, to help choose ``n_components``."""
    return reconstruction_errors(_read_window_archive(spark, data_dir))


def apply_stored_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each released model's saved transforms to the test contexts to build its inputs."""
    model_settings = ModelStore.from_tables(spark, data_dir).released().settings
    inputs = model_inputs(
        select_windows(_read_window_archive(spark, data_dir), "test"), model_settings
    )
    return inputs.select("model_id", "window_id", "step_no", "inputs")


def _read_window_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "window_archive")


def _fit_and_reload(
    spark: SparkSession, data_dir: str, output: str | None, *variant_names: str
) -> DataFrame:
    output = resolve_output_dir(spark, output)
    statistics = fit_statistics(_read_window_archive(spark, data_dir), InsulinAction())
    save_transforms(
        spark, statistics, [VARIANTS[name] for name in variant_names], output
    )
    return read_transforms(spark, output)


def _prepared_steps(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    variant: Variant,
    insulin: InsulinAction = InsulinAction(),
) -> DataFrame:
    archive = _read_window_archive(spark, data_dir)
    transforms = fit_transforms(
        archive, variant, resolve_output_dir(spark, output), insulin
    )
    return prepare_steps(archive, transforms, variant)
