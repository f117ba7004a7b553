"""Forecast error metrics. Aggregates are computed over all rows of a group, with one row per forecast step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the actual value to avoid division by zero in percentage errors.
APE_EPSILON = 1e-8


def residual(actual: str = "actual_cgm", predicted: str = "predicted_cgm") -> Column:
    return F.col(actual) - F.col(predicted)


def forecast_mae(
    actual: str = "actual_cgm", predicted: str = "predicted_cgm"
) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(residual(actual, predicted)))


def forecast_rmse(
    actual: str = "actual_cgm", predicted: str = "predicted_cgm"
) -> Column:
    """Return the root mean squared error."""
    error = residual(actual, predicted)
    return F.sqrt(F.avg(error * error))


def forecast_ape(
    actual: str = "actual_cgm",
    predicted: str = "predicted_cgm",
    eps: float = APE_EPSILON,
) -> Column:
    """Return the mean absolute percentage error."""
    return 100 * F.avg(
        F.abs(F.try_divide(residual(actual, predicted), F.col(actual) + eps))
    )


def error_metrics() -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``ape`` aggregate expressions."""
    return [
        forecast_mae().alias("mae"),
        forecast_rmse().alias("rmse"),
        forecast_ape().alias("ape"),
    ]


def persistence_mae() -> Column:
    """Return the MAE of the persistence baseline (repeat the last glucose value), which a useful model must beat."""
    return forecast_mae(predicted="last_glucose").alias("persistence_mae")


def window_mae(actual: str = "y", predicted: str = "predicted_cgm") -> Column:
    """Return the mean absolute error of one forecast, computed from two arrays in the same row."""
    errors = F.zip_with(
        actual, predicted, lambda y_true, y_pred: F.abs(y_true - y_pred)
    )
    return F.aggregate(errors, F.lit(0.0), lambda acc, error: acc + error) / F.size(
        actual
    )
