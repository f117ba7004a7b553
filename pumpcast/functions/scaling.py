"""SQL expressions for scaling and projecting one step. They reference the columns added by ``attach_params``.

These are SQL strings rather than Columns because they have dozens of terms, and every Column operation is a call
into the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence


def scaled_channels(values: Sequence[str]) -> list[str]:
    """Build SQL to standardise each channel. Channels missing from the row's scaler evaluate to null."""
    return [
        f"({value} - get(x_mean, {i})) / get(x_scale, {i})"
        for i, value in enumerate(values)
    ]


def projection(scaled: Sequence[str], loadings: str) -> str:
    """Build SQL for the centred step's dot product with one component. Channels without a loading contribute 0."""
    terms = (
        f"({value} - get(pca_center, {i})) * get({loadings}, {i})"
        for i, value in enumerate(scaled)
    )
    return " + ".join(f"coalesce({term}, 0D)" for term in terms)


def principal_components(scaled: Sequence[str], n_components: int) -> list[str]:
    return [
        projection(scaled, f"pca_loadings[{component}]")
        for component in range(n_components)
    ]


def array_sql(values: Sequence[str]) -> str:
    return f"array({', '.join(values)})"
