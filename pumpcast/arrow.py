"""Convert array columns between Arrow and NumPy without creating a Python object per value."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_tensor(column: pa.Array, *dims: int) -> np.ndarray:
    """Convert a column of flat arrays to a NumPy array of shape ``(rows, *dims)``."""
    if (
        column.null_count
        or pc.any(pc.not_equal(pc.list_value_length(column), math.prod(dims))).as_py()
    ):
        raise ValueError(f"every row must hold an array of shape {dims}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, *dims)


def to_list_array(
    values: pa.Array | np.ndarray,
    lengths: np.ndarray,
    null_mask: np.ndarray | None = None,
) -> pa.ListArray:
    """Split ``values`` into consecutive arrays of the given lengths; rows flagged in ``null_mask`` are null."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets,
        values,
        mask=None if null_mask is None else pa.array(null_mask, pa.bool_()),
    )
