"""Executor-side encoding of numeric runs as binary values, which shuffle far more cheaply than one row per number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pumpcast.llm.texts import sizes_to_offsets, concat_ranges

_BYTES_PER_VALUE = 8


def serialize_runs(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.BinaryArray:
    """Split ``values`` into consecutive runs of the given ``sizes`` and serialize each as one binary value."""
    offsets = pa.array(values.itemsize * sizes_to_offsets(sizes), pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def deserialize_runs(
    serialized: pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and run sizes that were passed to ``serialize_runs``."""
    if not len(serialized):
        return np.empty(0, dtype), np.empty(0, np.int64)
    serialized = serialized.cast(pa.large_binary()).combine_chunks()
    _, offsets_buffer, data_buffer = serialized.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, serialized.offset + len(serialized) + 1
    )[serialized.offset :]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def delta_encode_runs(
    values: np.ndarray, sizes: np.ndarray | list[int]
) -> pa.BinaryArray:
    """Delta-encode each run and split it into byte planes, least significant first.

    Ascending values then compress to about one byte each. Runs must not be empty.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    deltas = values.astype("<i8")
    deltas[1:] -= values[:-1]
    deltas[starts] = values[starts]
    data = np.empty(len(deltas), "<i8")
    for offsets, plane in zip(
        _iter_byte_offsets(sizes), deltas.view(np.uint8).reshape(-1, _BYTES_PER_VALUE).T
    ):
        data.view(np.uint8)[offsets] = plane
    return serialize_runs(data, sizes)


def delta_decode_runs(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``delta_encode_runs`` into a single concatenated array."""
    data, sizes = deserialize_runs(encoded, "<i8")
    deltas = np.empty(len(data), "<i8")
    starts = sizes_to_offsets(sizes)[:-1]
    for offsets, plane in zip(
        _iter_byte_offsets(sizes), deltas.view(np.uint8).reshape(-1, _BYTES_PER_VALUE).T
    ):
        plane[:] = data.view(np.uint8)[offsets]
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.cumsum(deltas, out=deltas)


def _iter_byte_offsets(sizes: np.ndarray | list[int]) -> Iterator[np.ndarray]:
    """Yield every value's offset for each byte plane, least significant first. The yielded array is reused."""
    offsets = concat_ranges(_BYTES_PER_VALUE * sizes_to_offsets(sizes)[:-1], sizes)
    strides = np.repeat(np.asarray(sizes, np.int32), sizes)
    for _ in range(_BYTES_PER_VALUE):
        yield offsets
        offsets += strides
