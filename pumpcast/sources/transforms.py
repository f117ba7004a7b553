"""Save and load scalers and principal components, with one row per context length and variant."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.domain import CHANNELS_WITH_IOB
from pumpcast.model.settings import Variant
from pumpcast.model.transforms import TrainStatistics, Transforms
from pumpcast.sources.literals import create_arrow_table
from pumpcast.sources.tables import StoredTable

SCHEMA = """context_len int, variant_name string, n_steps bigint, n_targets bigint, uses_iob boolean,
    action_minutes int, interval_minutes int, x_mean array<double>, x_scale array<double>, y_mean double,
    y_scale double, pca_center array<double>, pca_loadings array<array<double>>, pca_variances array<double>"""


def save_transforms(
    spark: SparkSession,
    statistics: Mapping[int, TrainStatistics],
    variants: Iterable[Variant],
    path: str,
) -> None:
    """Compute transforms for every variant and context length, and overwrite the table at ``path``."""
    rows = []
    for variant in variants:
        for context_len, stats in statistics.items():
            transforms = stats.transforms(variant.uses_iob, variant.n_components)
            row = {
                "context_len": context_len,
                "variant_name": variant.name,
                **transforms.to_row(),
            }
            if variant.n_components:
                row["pca_variances"] = (
                    stats.steps.first(len(transforms.x_mean))
                    .principal_components()[0]
                    .tolist()
                )
            rows.append(row | {"n_steps": stats.steps.n, "n_targets": stats.targets.n})
    StoredTable(spark, path).replace(create_arrow_table(rows, SCHEMA))


def read_transforms(spark: SparkSession, path: str) -> DataFrame:
    return StoredTable(spark, path).read()


def load_transforms(
    spark: SparkSession, path: str, variant_name: str
) -> dict[int, Transforms]:
    """Load a variant's transforms, keyed by context length."""
    rows = (
        read_transforms(spark, path)
        .filter(F.col("variant_name") == variant_name)
        .collect()
    )
    return {row.context_len: Transforms.from_row(row.asDict()) for row in rows}


def list_scalers(transforms: DataFrame) -> DataFrame:
    """Explode stored scalers into one row per channel, with the target scaler under the channel 'target'."""
    format_struct = "named_struct('channel', {}, 'n_values', {}, 'mean_value', {}, 'scale_value', {})".format
    features = f"transform(x_mean, (mean, i) -> {format_struct('channels[i]', 'n_steps', 'mean', 'x_scale[i]')})"
    target = format_struct("'target'", "n_targets", "y_mean", "y_scale")
    with_channels = transforms.withColumn("channels", F.lit(list(CHANNELS_WITH_IOB)))
    return with_channels.selectExpr(
        "context_len", "variant_name", f"inline(array_append({features}, {target}))"
    )


def list_components(transforms: DataFrame) -> DataFrame:
    """Explode PCA loadings into one row per component and channel, with the component's explained variance."""
    components = transforms.select(
        "*", F.posexplode("pca_loadings").alias("k", "loadings")
    )
    variance = F.get("pca_variances", "k")
    total_variance = F.aggregate(
        "pca_variances", F.lit(0.0), lambda total, value: total + value
    )
    return components.select(
        "*", F.posexplode("loadings").alias("i", "loading")
    ).select(
        "context_len",
        "variant_name",
        (F.col("k") + 1).alias("component_no"),
        F.get(F.lit(list(CHANNELS_WITH_IOB)), "i").alias("channel"),
        "loading",
        variance.alias("variance"),
        F.try_divide(variance, total_variance).alias("variance_share"),
    )
