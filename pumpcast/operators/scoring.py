"""Forecast with broadcast models as a narrow transformation, avoiding a shuffle."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpcast.arrow import to_list_array, to_tensor
from pumpcast.cluster import ship_package, get_shuffle_partitions
from pumpcast.domain import CHANNELS
from pumpcast.functions.arrays import all_finite, has_shape
from pumpcast.model.forecaster import Forecaster, ModelSpec
from pumpcast.model.network import Network
from pumpcast.operators.joins import union_all
from pumpcast.sources.contexts import read_array
from pumpcast.sources.models import MAX_GROUP_PARAMETERS

# At this size and above, a forecast costs hundreds of times as much as shuffling its context.
LARGE_MODEL_PARAMETERS = 500_000
UNKNOWN_MODEL = "unknown_model"

_RESPONSE_SCHEMA = "error string, predicted_cgm array<double>"
_FORECAST_TYPE = pa.list_(pa.float64())


def validate_contexts(contexts: DataFrame, context_len: Column | int) -> DataFrame:
    """Flag invalid contexts as 'bad_shape' or 'not_finite' unless ``error`` is set, and null out ``x`` on any error."""
    error = F.when(~has_shape("x", context_len, len(CHANNELS)), "bad_shape").when(
        ~all_finite(F.flatten("x")), "not_finite"
    )
    validated = contexts.withColumn(
        "error", F.coalesce("error", error) if "error" in contexts.columns else error
    )
    return validated.withColumn("x", F.when(F.isnull("error"), F.col("x")))


class Scorer:
    """Score any number of batch or streaming DataFrames with models that are broadcast once.

    Each model group is one size-limited broadcast variable. With multiple groups, the query plan has one branch
    per group. A ``precision`` of float32 nearly halves inference time for a large model, but makes a forecast's
    least significant digits depend on the batch it was computed in.
    """

    def __init__(
        self,
        spark: SparkSession,
        groups: Iterable[Sequence[Forecaster]],
        precision: str = "float64",
    ) -> None:
        ship_package(spark)
        self._precision = np.dtype(precision)
        self.specs: dict[str, ModelSpec] = {}
        self._groups: list[tuple[list[str], Broadcast]] = []
        for group in groups:
            if sum(len(model.weights) for model in group) > MAX_GROUP_PARAMETERS:
                raise ValueError(
                    f"a group of models may hold at most {MAX_GROUP_PARAMETERS} weights"
                )
            models = {model.spec.model_id: model for model in group}
            self.specs |= {model_id: model.spec for model_id, model in models.items()}
            self._groups.append((list(models), spark.sparkContext.broadcast(models)))
        if not self._groups:
            self._groups.append(([], spark.sparkContext.broadcast({})))

    def knows(self) -> Column:
        """Return a predicate for rows whose ``model_id`` is one of this scorer's models."""
        return _model_id_in(self.specs)

    def balance(self, windows: DataFrame) -> DataFrame:
        """Repartition windows evenly if any model is large, since an upstream filter may have skewed the partitions."""
        if all(
            spec.architecture.n_parameters < LARGE_MODEL_PARAMETERS
            for spec in self.specs.values()
        ):
            return windows
        return windows.repartition(get_shuffle_partitions(windows.sparkSession))

    def predict(self, contexts: DataFrame) -> DataFrame:
        """Validate and ``score`` external contexts. Rows that cannot be scored get an ``error`` instead."""
        context_lengths = {
            model_id: spec.shape.context_len for model_id, spec in self.specs.items()
        }
        length_by_model = F.create_map(
            [F.lit(item) for pair in context_lengths.items() for item in pair]
        ).cast("map<string, int>")
        existing_error = F.col("error") if "error" in contexts.columns else None
        contexts = contexts.withColumn(
            "error", F.when(self.knows(), existing_error).otherwise(UNKNOWN_MODEL)
        )
        return self.score(
            validate_contexts(contexts, F.try_element_at(length_by_model, "model_id"))
        )

    def score(self, windows: DataFrame, timed: bool = False) -> DataFrame:
        """Replace raw ``x`` with ``predicted_cgm`` in mg/dL, using the model given by each row's ``model_id``.

        A null ``x`` yields a null forecast. ``timed`` adds ``seconds``, the row's share of the time spent in the
        transforms and the network. Other columns pass through Python, so select only those needed downstream.
        """
        flattened = windows.withColumn("x", F.flatten("x"))
        added_fields = StructType.fromDDL("predicted_cgm array<double>, seconds double")
        scored = self._map(
            flattened,
            _score_partition,
            StructType([*flattened.drop("x").schema, *added_fields]),
        )
        return scored if timed else scored.drop("seconds")

    def answer(self, files: DataFrame, column: str = "npy_bytes") -> DataFrame:
        """Replace a column of ``.npy`` bytes with ``error`` and ``predicted_cgm`` in a single Python stage."""
        schema = StructType(
            [*files.drop(column).schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        return self._map(
            files, partial(_decode_and_score_partition, column, None), schema
        )

    def answer_by_length(
        self, files: DataFrame, column: str = "npy_bytes"
    ) -> DataFrame:
        """Like ``answer``, but select the model by matrix shape and add its ``model_id`` (null if none matches)."""
        by_length = {
            spec.shape.context_len: model_id for model_id, spec in self.specs.items()
        }
        if not by_length or len(by_length) < len(self.specs) or len(self._groups) > 1:
            raise ValueError(
                f"one group with one model per context length is needed, not {sorted(self.specs)}"
            )
        schema = StructType(
            [
                *files.drop(column).schema,
                *StructType.fromDDL(f"model_id string, {_RESPONSE_SCHEMA}"),
            ]
        )
        return self._map(
            files, partial(_decode_and_score_partition, column, by_length), schema
        )

    def _map(
        self, df: DataFrame, partition_func: Callable, schema: StructType
    ) -> DataFrame:
        """Apply ``partition_func`` to each model group's rows. Rows with unknown models go to the last group."""
        branches = []
        for group_no, (model_ids, models) in enumerate(self._groups, 1):
            group_df = df
            if group_no < len(self._groups):
                group_df = df.filter(_model_id_in(model_ids))
                df = df.filter(~_model_id_in(model_ids))
            branches.append(
                group_df.mapInArrow(
                    partial(partition_func, _TaskModelCache(models, self._precision)),
                    schema,
                )
            )
        return union_all(branches)


def score_windows(
    windows: DataFrame, model: Forecaster, precision: str = "float64"
) -> DataFrame:
    """Run ``Scorer.score`` with a single model, which may use either kind of positional encoding."""
    scorer = Scorer(windows.sparkSession, [[model]], precision)
    return scorer.score(
        scorer.balance(windows).withColumn("model_id", F.lit(model.spec.model_id))
    ).drop("model_id")


def predict(
    contexts: DataFrame, model: Forecaster, precision: str = "float64"
) -> DataFrame:
    """Forecast with a single model, using ``Scorer.answer`` if ``npy_bytes`` is present, else ``Scorer.predict``."""
    scorer = Scorer(contexts.sparkSession, [[model]], precision)
    inputs = contexts.withColumn("model_id", F.lit(model.spec.model_id))
    return (
        scorer.answer(inputs)
        if "npy_bytes" in contexts.columns
        else scorer.predict(inputs)
    ).drop("model_id")


class _TaskModelCache:
    """Per-task cache for a broadcast model group. Networks are initialized lazily."""

    def __init__(self, models: Broadcast, precision: np.dtype) -> None:
        self._models = models
        self._precision = precision
        self._networks = {}

    def shape_of(self, model_id: str | None) -> tuple[int, int] | None:
        model = self._models.value.get(model_id)
        return None if model is None else (model.spec.shape.context_len, len(CHANNELS))

    def prepare(self, model_id: str) -> tuple[ModelSpec, Network]:
        model = self._models.value[model_id]
        if model_id not in self._networks:
            self._networks[model_id] = model.spec.network(
                model.weights.astype(self._precision, copy=False)
            )
        return model.spec, self._networks[model_id]

    def forecast(self, model_id: str, contexts: np.ndarray) -> pa.ListArray:
        spec, network = self.prepare(model_id)
        with np.errstate(all="ignore"):
            values = spec.transforms.unscale_targets(
                network.forecast(spec.transforms.inputs(contexts))
            )
        return to_list_array(
            values.astype(np.float64).ravel(),
            np.full(len(contexts), spec.shape.horizon),
        )


def _model_id_in(model_ids: Iterable[str]) -> Column:
    return F.coalesce(F.col("model_id").isin(list(model_ids)), F.lit(False))


def _score_partition(
    models: _TaskModelCache, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def with_forecasts(
        rows: pa.RecordBatch, forecasts: pa.Array, seconds: float
    ) -> pa.RecordBatch:
        scored = rows.drop_columns("x").append_column("predicted_cgm", forecasts)
        return scored.append_column(
            "seconds", pa.repeat(seconds / len(rows), len(rows))
        )

    for batch in batches:
        if n_nulls := batch["x"].null_count:
            yield with_forecasts(
                batch.filter(batch["x"].is_null()),
                pa.nulls(n_nulls, _FORECAST_TYPE),
                0.0,
            )
            batch = batch.filter(batch["x"].is_valid())
        for model_id in batch["model_id"].unique().to_pylist():
            models.prepare(model_id)
            rows = batch.filter(pc.equal(batch["model_id"], model_id))
            contexts = to_tensor(rows["x"], *models.shape_of(model_id))
            start_time = time.perf_counter()
            yield with_forecasts(
                rows,
                models.forecast(model_id, contexts),
                time.perf_counter() - start_time,
            )


def _decode_and_score_partition(
    column: str,
    by_length: dict[int, str] | None,
    models: _TaskModelCache,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    model_by_shape = {
        (length, len(CHANNELS)): model_id
        for length, model_id in (by_length or {}).items()
    }

    def get_validation_error(
        array: np.ndarray | None, model_id: str | None
    ) -> str | None:
        if not model_by_shape and models.shape_of(model_id) is None:
            return UNKNOWN_MODEL
        if array is None:
            return "unreadable"
        if array.shape != models.shape_of(model_id):
            return "bad_shape"
        return None if np.isfinite(array.astype(np.float64)).all() else "not_finite"

    for batch in batches:
        arrays, rows = list(
            map(read_array, batch[column].to_pylist())
        ), batch.drop_columns(column)
        if model_by_shape:
            model_ids = [
                None if array is None else model_by_shape.get(array.shape)
                for array in arrays
            ]
            rows = rows.append_column("model_id", pa.array(model_ids, pa.string()))
        grouped_indices = defaultdict(list)
        for i, (array, model_id) in enumerate(
            zip(arrays, rows["model_id"].to_pylist())
        ):
            grouped_indices[model_id, get_validation_error(array, model_id)].append(i)
        for (model_id, error), indices in grouped_indices.items():
            contexts = (
                None
                if error
                else np.stack([arrays[i] for i in indices], dtype=np.float64)
            )
            forecasts = (
                pa.nulls(len(indices), _FORECAST_TYPE)
                if error
                else models.forecast(model_id, contexts)
            )
            validated = rows.take(indices).append_column(
                "error", pa.array([error] * len(indices), pa.string())
            )
            yield validated.append_column("predicted_cgm", forecasts)
