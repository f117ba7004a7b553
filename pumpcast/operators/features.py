"""Apply fitted transforms to whole windows or exploded steps without shuffling them.

``attach_params`` joins the parameters as columns, so one query plan handles multiple datasets or models.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.cluster import ship_package
from pumpcast.domain import CHANNELS, CHANNELS_WITH_IOB, InsulinAction
from pumpcast.functions.insulin import insulin_series
from pumpcast.functions.scaling import (
    array_sql,
    principal_components,
    projection,
    scaled_channels,
)
from pumpcast.model.settings import Variant
from pumpcast.model.transforms import Transforms
from pumpcast.operators.joins import broadcast_if_small
from pumpcast.sources.literals import create_dataframe

PARAMETER_SCHEMA = """x_mean array<double>, x_scale array<double>, y_mean double, y_scale double,
    pca_center array<double>, pca_loadings array<array<double>>"""
PARAMETERS = ("x_mean", "x_scale", "y_mean", "y_scale", "pca_center", "pca_loadings")


def attach_params(
    windows: DataFrame, transforms_by_length: Mapping[int, Transforms]
) -> DataFrame:
    """Join fitted parameters to windows on ``context_len``, dropping windows with no match."""
    rows = [
        {"context_len": length, **transforms.to_row()}
        for length, transforms in transforms_by_length.items()
    ]
    params = create_dataframe(
        windows.sparkSession, rows, f"context_len int, {PARAMETER_SCHEMA}"
    )
    return windows.join(broadcast_if_small(params), "context_len")


def to_float32(windows: DataFrame) -> DataFrame:
    """Cast features and targets to float32, the precision used for training."""
    return windows.withColumns(
        {
            "x": F.col("x").cast("array<array<float>>"),
            "y": F.col("y").cast("array<float>"),
        }
    )


def append_iob(
    windows: DataFrame, insulin: InsulinAction = InsulinAction()
) -> DataFrame:
    """Append insulin on board as the last channel of each step in unscaled ``x``. It resets to 0 for each window."""
    return (
        _with_iob(windows, insulin)
        .withColumn("x", F.zip_with("x", "_iob", F.array_append))
        .drop("_iob")
    )


def standardize(windows: DataFrame, n_channels: int = len(CHANNELS)) -> DataFrame:
    """Scale ``x`` and ``y`` with the attached parameters."""
    scaled_x = F.expr(
        f"transform(x, step -> {array_sql(scaled_channels(_array_element_exprs('step', n_channels)))})"
    )
    return windows.withColumns(
        {
            "x": scaled_x,
            "y": F.expr("transform(y, value -> (value - y_mean) / y_scale)"),
        }
    )


def unstandardize(values: Column | str) -> Column:
    """Convert scaled targets or forecasts back to mg/dL using the attached parameters."""
    return F.transform(values, lambda value: value * F.col("y_scale") + F.col("y_mean"))


def project_pca(windows: DataFrame, n_channels: int, n_components: int) -> DataFrame:
    """Project each scaled step of ``x`` onto the attached principal components."""
    components = principal_components(
        _array_element_exprs("step", n_channels), n_components
    )
    return windows.withColumn(
        "x", F.expr(f"transform(x, step -> {array_sql(components)})")
    )


def prepare_features(
    windows: DataFrame, transforms_by_length: Mapping[int, Transforms], variant: Variant
) -> DataFrame:
    """Transform ``x`` into the variant's model inputs and ``y`` into scaled targets."""
    n_channels = len(CHANNELS) + variant.uses_iob
    prepared = attach_params(windows, transforms_by_length)
    prepared = standardize(
        (
            append_iob(prepared, _get_insulin_action(transforms_by_length))
            if variant.uses_iob
            else prepared
        ),
        n_channels,
    )
    if variant.n_components:
        prepared = project_pca(prepared, n_channels, variant.n_components)
    return prepared.select(*windows.columns)


def explode_steps(
    windows: DataFrame, insulin: InsulinAction | None = None
) -> DataFrame:
    """Explode to one row per context step: ``step_no``, a column per channel and, if ``insulin`` is set, ``iob``."""
    channel_exprs = [
        f"{expr} as {name}"
        for expr, name in zip(_array_element_exprs("_step", len(CHANNELS)), CHANNELS)
    ]
    if insulin:
        windows = _with_iob(windows, insulin)
        channel_exprs.append("_iob[step_no] as iob")
    steps = windows.select("*", F.posexplode("x").alias("step_no", "_step"))
    return steps.selectExpr("*", *channel_exprs).drop("x", "_step", "_iob")


def standardize_steps(
    steps: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Scale the channel columns with the attached parameters."""
    return steps.withColumns(
        {name: F.expr(expr) for name, expr in zip(channels, scaled_channels(channels))}
    )


def prepare_steps(
    windows: DataFrame, transforms_by_length: Mapping[int, Transforms], variant: Variant
) -> DataFrame:
    """Prepare features with one row per step: scaled channels, unscaled ``iob_units`` and ``pc1``, ``pc2``, etc."""
    channels = CHANNELS_WITH_IOB if variant.uses_iob else CHANNELS
    steps = explode_steps(
        attach_params(windows, transforms_by_length),
        _get_insulin_action(transforms_by_length) if variant.uses_iob else None,
    )
    if variant.uses_iob:
        steps = steps.withColumn("iob_units", F.col("iob"))
    components = principal_components(channels, variant.n_components or 0)
    component_exprs = [
        f"{component} as pc{number}" for number, component in enumerate(components, 1)
    ]
    return (
        standardize_steps(steps, channels)
        .selectExpr("*", *component_exprs)
        .drop(*PARAMETERS)
    )


def input_columns(variant: Variant) -> list[str]:
    """Return the ``prepare_steps`` columns that the variant uses as model inputs."""
    if variant.n_components:
        return [f"pc{number}" for number in range(1, variant.n_components + 1)]
    return list(CHANNELS_WITH_IOB[: variant.n_inputs])


def model_inputs(
    windows: DataFrame, models: DataFrame, insulin: InsulinAction = InsulinAction()
) -> DataFrame:
    """Build per-step ``inputs`` for each model in a settings table and each window with its context length."""
    params = broadcast_if_small(models.select("model_id", "context_len", *PARAMETERS))
    steps = standardize_steps(
        explode_steps(windows, insulin).join(params, "context_len"), CHANNELS_WITH_IOB
    )
    projection_sql = f"transform(pca_loadings, loadings -> {projection(CHANNELS_WITH_IOB, 'loadings')})"
    inputs = F.expr(
        f"coalesce({projection_sql}, slice({array_sql(CHANNELS_WITH_IOB)}, 1, size(x_mean)))"
    )
    return steps.withColumn("inputs", inputs).drop(*PARAMETERS, *CHANNELS_WITH_IOB)


def _get_insulin_action(
    transforms_by_length: Mapping[int, Transforms],
) -> InsulinAction:
    """Return the single insulin action shared by transforms fitted together, or the default if there are none."""
    [insulin] = {
        transforms.insulin for transforms in transforms_by_length.values()
    } or {InsulinAction()}
    return insulin


def _with_iob(windows: DataFrame, insulin: InsulinAction) -> DataFrame:
    ship_package(windows.sparkSession)
    return windows.withColumn("_iob", insulin_series("x", insulin))


def _array_element_exprs(array: str, n: int) -> list[str]:
    return [f"{array}[{i}]" for i in range(n)]
