"""Validate stored tensors on the executors, without loading a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.domain import CHANNELS
from pumpcast.functions.arrays import all_finite
from pumpcast.model.architecture import layer_shapes, outer_shapes

_LAYER_TENSOR_PATTERN = r"\Alayers\.(0|[1-9][0-9]*)\.(.+)\z"

# SQL for the shape and the row-major values of each transform parameter.
_PARAMETER_ARRAYS = {
    "x_mean": ("size(x_mean)", "x_mean"),
    "x_scale": ("size(x_scale)", "x_scale"),
    "y_mean": ("1", "array(y_mean)"),
    "y_scale": ("1", "array(y_scale)"),
    "pca_center": ("size(pca_center)", "pca_center"),
    "pca_loadings": (
        "size(pca_loadings), size(get(pca_loadings, 0))",
        "flatten(pca_loadings)",
    ),
}


def describe_tensors(weights: DataFrame) -> DataFrame:
    """Replace each tensor's ``cells`` with the summary columns ``n_cells`` and ``is_finite``."""
    return weights.withColumns(
        {"n_cells": F.size("cells"), "is_finite": all_finite("cells")}
    ).drop("cells")


def parameter_count() -> Column:
    """Return an aggregate expression that counts stored weights from ``describe_tensors`` output."""
    return F.coalesce(F.sum("n_cells"), F.lit(0))


def check_models(settings: DataFrame, weights: DataFrame) -> DataFrame:
    """Count each model's parameters and missing, extra, wrong-shape and non-finite tensors; flag loadable models."""
    n_inputs = F.coalesce(
        F.array_size("pca_loadings"), len(CHANNELS) + F.col("uses_iob").cast("int")
    )
    architectures = settings.select(
        "model_id", "d_model", "n_heads", "n_layers", "d_ff", n_inputs.alias("n_inputs")
    )
    d_model = F.col("d_model").cast("bigint")
    outer_dims = outer_shapes(F.col("n_inputs"), d_model)
    layer_dims = layer_shapes(d_model, F.col("d_ff"))

    name = F.col("tensor_name")
    is_layer_tensor = F.regexp_extract(name, _LAYER_TENSOR_PATTERN, 1).try_cast(
        "bigint"
    ) < F.col("n_layers")
    expected_shape = F.when(
        is_layer_tensor,
        _lookup_shape(F.regexp_extract(name, _LAYER_TENSOR_PATTERN, 2), layer_dims),
    )
    tensors = architectures.join(describe_tensors(weights), "model_id", "left")
    tensors = tensors.withColumn(
        "required", expected_shape.otherwise(_lookup_shape(name, outer_dims))
    )

    expected_size = F.aggregate("required", F.lit(1.0), lambda acc, dim: acc * dim)
    shape_mismatch = (F.col("dims").cast("array<bigint>") != F.col("required")) | (
        F.col("n_cells") != expected_size
    )
    n_expected_tensors = len(outer_dims) + len(layer_dims) * F.col("n_layers").cast(
        "bigint"
    )
    counts = tensors.groupBy("model_id", "d_model", "n_heads", "n_layers").agg(
        F.count(name).alias("n_tensors"),
        parameter_count().alias("n_parameters"),
        (n_expected_tensors - F.count("required")).alias("n_missing"),
        (F.count(name) - F.count("required")).alias("n_surplus"),
        F.count_if(shape_mismatch).alias("n_misshaped"),
        F.count_if(~F.col("is_finite")).alias("n_not_finite"),
    )
    is_loadable = F.expr(
        "n_missing + n_surplus + n_misshaped + n_not_finite = 0 and d_model % n_heads = 0"
    )
    return counts.withColumn("is_loadable", is_loadable).drop(
        "d_model", "n_heads", "n_layers"
    )


def model_checksums(settings: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the shape and checksum of every tensor and transform parameter, to verify a copy against its original.

    The checksum weights each absolute value by its position, so it also detects reordered values.
    """
    structs = [
        F.expr(
            f"named_struct('array_name', '{name}', 'dims', array({dims_sql}), 'cells', {values_sql})"
        )
        for name, (dims_sql, values_sql) in _PARAMETER_ARRAYS.items()
    ]
    parameters = settings.select("model_id", F.inline(F.array(structs)))
    arrays = parameters.filter(F.isnotnull("cells")).unionByName(
        weights.withColumnRenamed("tensor_name", "array_name")
    )
    elements = arrays.select(
        "model_id",
        "array_name",
        "dims",
        F.posexplode_outer("cells").alias("i", "value"),
    )
    checksum = F.coalesce(F.sum((F.col("i") + 1) * F.abs("value")), F.lit(0.0))
    return elements.groupBy("model_id", "array_name", "dims").agg(
        checksum.alias("checksum")
    )


def _lookup_shape(name: Column, shapes: dict) -> Column:
    dims = [
        F.array([F.lit(size) for size in shape]).cast("array<bigint>")
        for shape in shapes.values()
    ]
    return F.try_element_at(F.map_from_arrays(F.lit(list(shapes)), F.array(dims)), name)
