"""Per-patient forecasters, each fine-tuned from a shared model on that patient's training windows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.arrow import to_list_array
from pumpcast.cluster import run_concurrently, ship_package, get_shuffle_partitions
from pumpcast.jobs.fine_tuning import fine_tune_weights
from pumpcast.model.forecaster import Forecaster, ModelSpec
from pumpcast.model.optimizer import AdamState
from pumpcast.operators.numbering import split_by_group_size
from pumpcast.operators.training import scaled_tensors
from pumpcast.sources.datasets import select_windows
from pumpcast.sources.literals import create_dataframe, create_arrow_table
from pumpcast.sources.models import broadcast_models
from pumpcast.sources.tables import StoredTable

# Patients with at most this many windows are never split across tasks.
_SMALL_PATIENT_THRESHOLD = 5_000
_MODEL_SCHEMA = "ptid bigint, weights array<float>"
_LOSS_SCHEMA = "ptid bigint, is_train boolean, n bigint, personal double, shared double"


def fine_tune_per_patient(
    windows: DataFrame,
    shared_model: Forecaster,
    path: str,
    n_updates: int = 10,
    learning_rate: float = 1e-4,
) -> DataFrame:
    """Fine-tune a model per patient, write the weights to ``path``, and evaluate the reloaded and shared models.

    Each model gets the same updates as in ``fine_tune``; a patient without training windows keeps the shared weights.
    Returns one row per ``ptid`` with the train and held-out (val and test) window counts, the patient model's
    ``train_mae``, and the held-out MAE of both models. Errors are in mg/dL. Each patient is trained in a single task,
    except for patients with too many windows, whose gradients are aggregated across tasks.
    """
    spark = windows.sparkSession
    n_partitions = get_shuffle_partitions(windows.sparkSession)
    ship_package(spark)
    model_broadcast = broadcast_models(spark, [shared_model])
    windows = select_windows(windows, context_len=shared_model.spec.shape.context_len)
    regular_df, skewed_df = split_by_group_size(
        windows, ["ptid"], small_rows=_SMALL_PATIENT_THRESHOLD
    )

    def fine_tune_patient(group: pa.Table) -> pa.Table:
        [model] = model_broadcast.value
        state = AdamState.start(model.weights.astype(np.float32))
        train_rows = group.filter(group["is_train"])
        if len(train_rows):
            network = model.spec.network(state.weights)
            tensors = _tensors(train_rows, model.spec)
            for _ in range(n_updates):
                state.update(network.loss_and_gradient(*tensors)[1], learning_rate)
        return pa.table(
            {
                "ptid": group["ptid"][:1],
                "weights": to_list_array(state.weights, [len(state.weights)]),
            }
        )

    def fine_tune_distributed(ptid: int | None) -> dict:
        train_df = (
            select_windows(skewed_df, "train")
            .filter(F.col("ptid").eqNullSafe(ptid))
            .repartition(n_partitions)
        )
        return {
            "ptid": ptid,
            "weights": fine_tune_weights(
                train_df, shared_model, n_updates, learning_rate
            )[0].astype(np.float32),
        }

    def compute_losses(group: pa.Table, stored_model: pa.Table) -> pa.Table:
        [model], losses = model_broadcast.value, []
        model_weights = {
            "personal": stored_model["weights"][0].values.to_numpy(),
            "shared": model.weights.astype(np.float32),
        }
        for is_train in group["is_train"].unique().to_pylist():
            inputs, targets = _tensors(
                group.filter(group["is_train"].to_numpy() == is_train), model.spec
            )
            errors = {
                name: np.abs(model.spec.network(weights).forecast(inputs) - targets)
                for name, weights in model_weights.items()
            }
            metadata = {
                "ptid": stored_model["ptid"][0].as_py(),
                "is_train": is_train,
                "n": len(targets),
            }
            losses.append(
                metadata
                | {name: error.mean(axis=1).sum() for name, error in errors.items()}
            )
        return pa.Table.from_pylist(losses, loss_schema)

    loss_schema = create_arrow_table([], _LOSS_SCHEMA).schema
    examples = _select_examples(regular_df, F.lit(0))
    models = (
        examples.repartition(n_partitions, "ptid")
        .groupBy("ptid")
        .applyInArrow(fine_tune_patient, _MODEL_SCHEMA)
    )
    skewed_ptids = (
        []
        if skewed_df is None
        else [ptid for (ptid,) in skewed_df.select("ptid").distinct().collect()]
    )
    if skewed_ptids:
        model_rows = run_concurrently(
            spark, [partial(fine_tune_distributed, ptid) for ptid in skewed_ptids]
        )
        models = models.union(create_dataframe(spark, model_rows, _MODEL_SCHEMA))
        examples = examples.union(
            _select_examples(
                skewed_df, F.pmod(F.xxhash64(*skewed_df.columns), F.lit(n_partitions))
            )
        )
    table = StoredTable(spark, path)
    table.replace(models, shared_model.spec.to_row())

    is_skewed = F.coalesce(
        F.col("ptid").isin(set(skewed_ptids) - {None}), F.lit(False)
    ) | (F.isnull("ptid") & (None in skewed_ptids))
    salts = F.sequence(
        F.lit(0).cast("bigint"), F.when(is_skewed, n_partitions - 1).otherwise(0)
    )
    cogroup_inputs = examples, table.read().withColumn("part", F.explode(salts))
    left, right = (
        df.repartition(n_partitions, "ptid", "part").groupBy("ptid", "part")
        for df in cogroup_inputs
    )
    return _summarise_losses(
        left.cogroup(right).applyInArrow(compute_losses, _LOSS_SCHEMA),
        shared_model.spec.transforms.y_scale,
    )


def load_patient_model(spark: SparkSession, path: str, ptid: int | None) -> Forecaster:
    table = StoredTable(spark, path)
    row = table.read().filter(F.col("ptid").eqNullSafe(ptid)).first()
    if row is None:
        raise LookupError(f"no model is stored for patient {ptid}")
    return Forecaster(
        ModelSpec.from_row(table.notes()), np.array(row.weights, np.float32)
    )


def _select_examples(windows: DataFrame, salt: Column) -> DataFrame:
    is_train = (F.col("split_name") == "train").alias("is_train")
    key_cols = F.col("ptid").cast("bigint"), salt.cast("bigint").alias("part")
    return windows.select(*key_cols, is_train, F.flatten("x").alias("x"), "y")


def _tensors(table: pa.Table, spec: ModelSpec) -> tuple[np.ndarray, np.ndarray]:
    return scaled_tensors(pa.concat_batches(table.to_batches()), spec)


def _summarise_losses(losses: DataFrame, y_scale: float) -> DataFrame:
    def sum_for_split(col_name: str, is_train: bool) -> Column:
        return F.sum(F.when(F.col("is_train") == is_train, F.col(col_name)))

    def mae(col_name: str, is_train: bool) -> Column:
        return (
            y_scale * sum_for_split(col_name, is_train) / sum_for_split("n", is_train)
        )

    return losses.groupBy("ptid").agg(
        F.coalesce(sum_for_split("n", True), F.lit(0)).alias("n_train"),
        F.coalesce(sum_for_split("n", False), F.lit(0)).alias("n_held_out"),
        mae("personal", True).alias("train_mae"),
        mae("personal", False).alias("personal_mae"),
        mae("shared", False).alias("shared_mae"),
    )
