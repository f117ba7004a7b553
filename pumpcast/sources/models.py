"""Save and load models as a table of settings and transforms and a table of tensors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.model.forecaster import Forecaster, ModelSpec
from pumpcast.sources.catalog import SCHEMAS, read_table
from pumpcast.sources.literals import create_dataframe
from pumpcast.sources.tables import KeyedTable

# Maximum number of weights collected or broadcast at once (100 MB). This stays within Spark's default message and
# result size limits, even when training adds two optimizer moments per weight.
MAX_GROUP_PARAMETERS = 25_000_000
MAX_MODELS = 10_000

_SAVED_SCHEMA = f"""{SCHEMAS["stored_models"]}, horizon int, action_minutes int, interval_minutes int,
    tensor_name string, dims array<int>, cells array<float>"""


class ModelStore:
    """A collection of models, backed by ``settings`` (one row per model) and ``weights`` (one row per tensor)."""

    def __init__(self, settings: DataFrame, weights: DataFrame) -> None:
        self.settings, self.weights = settings, weights

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ModelStore:
        return cls(
            read_table(spark, data_dir, "stored_models"),
            read_table(spark, data_dir, "model_weights"),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ModelStore:
        """Open the models saved at ``path``. Selecting a model reads only its own partition."""
        df = _saved_table(spark, path).read()
        tensor_columns = ["tensor_name", "dims", "cells"]
        weights = df.filter(F.isnotnull("tensor_name")).select(
            "model_id", *tensor_columns
        )
        return cls(df.filter(F.isnull("tensor_name")).drop(*tensor_columns), weights)

    @classmethod
    def for_serving(
        cls, spark: SparkSession, data_dir: str, path: str | None = None
    ) -> ModelStore:
        """Return the released models from ``path``, or from the standard input tables if no path is given."""
        return (
            cls.open(spark, path) if path else cls.from_tables(spark, data_dir)
        ).released()

    def released(self) -> ModelStore:
        return ModelStore(self.settings.filter("is_released"), self.weights)

    def save(self, path: str) -> None:
        """Upsert the models into ``path`` by ``model_id``, leaving other saved models unchanged."""
        spark = self.settings.sparkSession
        combined = create_dataframe(spark, [], _SAVED_SCHEMA)
        for df in (
            self.settings,
            self.weights.join(self.settings, "model_id", "left_semi"),
        ):
            combined = combined.unionByName(df, allowMissingColumns=True)
        _saved_table(spark, path).upsert(combined)

    def load(self, model_id: str) -> Forecaster:
        return next(self.load_groups([model_id]))[0]

    def load_groups(
        self, model_ids: Sequence[str] | None = None
    ) -> Iterator[list[Forecaster]]:
        """Fetch and verify the named models, or all, in groups of at most ``MAX_GROUP_PARAMETERS`` weights."""
        group, n_parameters = [], 0
        for spec in self._specs(model_ids):
            if spec.architecture.n_parameters > MAX_GROUP_PARAMETERS:
                raise ValueError(
                    f"model {spec.model_id!r} is too large to be copied to every task"
                )
            if n_parameters + spec.architecture.n_parameters > MAX_GROUP_PARAMETERS:
                yield self._fetch(group)
                group, n_parameters = [], 0
            group.append(spec)
            n_parameters += spec.architecture.n_parameters
        if group:
            yield self._fetch(group)

    def _specs(self, model_ids: Sequence[str] | None) -> list[ModelSpec]:
        selected = (
            self.settings
            if model_ids is None
            else self.settings.filter(F.col("model_id").isin(list(model_ids)))
        )
        rows = selected.take(MAX_MODELS + 1)
        if len(rows) > MAX_MODELS:
            raise ValueError(f"more than {MAX_MODELS} models were selected")
        if missing_ids := set(model_ids or ()) - {row.model_id for row in rows}:
            raise LookupError(f"no stored model is named {sorted(missing_ids)}")
        return [
            ModelSpec.from_row(row.asDict())
            for row in sorted(rows, key=lambda row: row.model_id)
        ]

    def _fetch(self, specs: Sequence[ModelSpec]) -> list[Forecaster]:
        """Collect weights and build the models. Declared shapes cap the result size, regardless of table contents."""
        sizes = [
            math.prod(dims)
            for spec in specs
            for dims in spec.architecture.shapes.values()
        ]
        cells = F.when(F.size("cells") <= max(sizes), F.col("cells")).alias("cells")
        selected = self.weights.filter(
            F.col("model_id").isin([spec.model_id for spec in specs])
        )
        table = (
            selected.select("model_id", "tensor_name", "dims", cells)
            .coalesce(1)
            .limit(len(sizes) + 1)
            .toArrow()
        )
        tensors = {spec.model_id: {} for spec in specs}
        for row, values in zip(table.drop_columns("cells").to_pylist(), table["cells"]):
            flat_values = (
                values.values.to_numpy(zero_copy_only=False)
                if values.is_valid
                else np.empty(0)
            )
            tensors[row["model_id"]][row["tensor_name"]] = (
                tuple(row["dims"]),
                flat_values,
            )
        return [_build_forecaster(spec, tensors[spec.model_id]) for spec in specs]


def broadcast_models(spark: SparkSession, models: Sequence) -> Broadcast:
    """Broadcast models, or any objects with a model ``spec``, after checking their total parameter count."""
    if (
        sum(model.spec.architecture.n_parameters for model in models)
        > MAX_GROUP_PARAMETERS
    ):
        raise ValueError(
            f"more than {MAX_GROUP_PARAMETERS} weights are too many to be copied to every task"
        )
    return spark.sparkContext.broadcast(models)


def save_model(spark: SparkSession, model: Forecaster, path: str) -> None:
    """Atomically save a model's settings, transforms and weights under its id, marked as unreleased."""
    _save(spark, model, path, is_released=False)


def release_model(
    spark: SparkSession, path: str, model_id: str, release_path: str | None = None
) -> None:
    """Mark a saved model as released for serving, either in place or as a copy in ``release_path``.

    Rejects models with invalid scalers or with missing, incorrectly shaped or non-finite tensors.
    """
    model = load_model(spark, path, model_id)
    if not model.spec.transforms.is_sound:
        raise ValueError(f"model {model_id!r} has damaged scalers or components")
    _save(spark, model, release_path or path, is_released=True)


def load_model(spark: SparkSession, path: str, model_id: str) -> Forecaster:
    return ModelStore.open(spark, path).load(model_id)


def _save(spark: SparkSession, model: Forecaster, path: str, is_released: bool) -> None:
    tensors = model.spec.architecture.unpack(model.weights.astype(np.float32))
    model_id = model.spec.model_id
    rows = [model.spec.to_row() | {"is_released": is_released}]
    for name, tensor in tensors.items():
        rows.append(
            {
                "model_id": model_id,
                "tensor_name": name,
                "dims": tensor.shape,
                "cells": tensor.ravel(),
            }
        )
    _saved_table(spark, path).upsert(
        create_dataframe(spark, rows, _SAVED_SCHEMA).coalesce(1)
    )


def _saved_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, key=["model_id"], partition_by=["model_id"])


def _build_forecaster(
    spec: ModelSpec, tensors: dict[str, tuple[tuple[int, ...], np.ndarray]]
) -> Forecaster:
    shapes = spec.architecture.shapes
    valid_names = {
        name
        for name, (dims, values) in tensors.items()
        if dims == shapes.get(name)
        and len(values) == math.prod(dims)
        and np.isfinite(values).all()
    }
    if invalid_names := (shapes.keys() | tensors.keys()) - valid_names:
        raise ValueError(
            f"model {spec.model_id!r} has missing, surplus or damaged tensors: {sorted(invalid_names)}"
        )
    return Forecaster(spec, np.concatenate([tensors[name][1] for name in shapes]))
