"""Read and decode context matrices from NumPy ``.npy`` files."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpcast.arrow import to_list_array
from pumpcast.cluster import ship_package
from pumpcast.domain import CHANNELS
from pumpcast.sources.files import file_stream, listed_files

_FOLDER_OPTIONS = {"pathGlobFilter": "*.npy", "recursiveFileLookup": "true"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_DIM = np.iinfo(np.int32).max


def read_context_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.npy`` files under ``path`` as ``file_path`` and ``npy_bytes``."""
    files = _as_context_files(spark.read.load(path, "binaryFile", **_FOLDER_OPTIONS))
    return files.unionByName(find_unread_files(listed_files(files), files))


def find_unread_files(uris: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return a row with empty content for each listed file that is missing from ``loaded_files``.

    Spark lists zero-byte files but returns no rows for them. They need an error row like any other invalid file.
    """
    path = F.url_decode(
        F.replace(
            F.regexp_replace("uri", r"\A([^:/]+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )
    all_files = uris.toDF("uri").select(
        path.alias("file_path"), F.lit(b"").alias("npy_bytes")
    )
    return all_files.join(loaded_files, "file_path", "left_anti")


def stream_context_files(
    spark: SparkSession, path: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Streaming version of ``read_context_files``. Zero-byte files are handled by the ``WatchedFolder`` job."""
    reader = file_stream(spark, files_per_batch).options(**_FOLDER_OPTIONS)
    return _as_context_files(reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA))


def read_contexts(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read and decode the ``.npy`` files under ``path``."""
    return decode_contexts(read_context_files(spark, path))


def decode_contexts(files: DataFrame, column: str = "npy_bytes") -> DataFrame:
    """Replace a column of ``.npy`` bytes with the decoded columns ``dims``, ``error`` and ``x``.

    ``error`` is 'unreadable' unless the content is a complete integer or float array. ``x`` holds the values as
    doubles if the array has shape (steps, 4 channels). Pickled content is rejected and never executed.
    """
    ship_package(files.sparkSession)
    decoded_schema = StructType.fromDDL(
        "dims array<int>, error string, x array<array<double>>"
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [read_array(content) for content in batch[column].to_pylist()]
            dims = pa.array(
                [None if array is None else array.shape for array in arrays],
                pa.list_(pa.int32()),
            )
            errors = pa.array(
                ["unreadable" if array is None else None for array in arrays],
                pa.string(),
            )
            decoded = batch.append_column("dims", dims).append_column("error", errors)
            yield decoded.append_column("x", _to_arrow_matrices(arrays)).drop_columns(
                column
            )

    return files.mapInArrow(
        decode_batches, StructType([*files.drop(column).schema, *decoded_schema])
    )


def read_array(content: bytes | None) -> np.ndarray | None:
    """Parse ``.npy`` bytes, returning None unless they contain a complete integer or float array."""
    try:
        array = np.lib.format.read_array(io.BytesIO(content), allow_pickle=False)
    except Exception:
        # A corrupt header can raise almost any exception, from SyntaxError to MemoryError.
        return None
    return (
        array
        if array.dtype.kind in "iuf" and max(array.shape, default=0) <= _MAX_DIM
        else None
    )


def _to_arrow_matrices(arrays: list[np.ndarray | None]) -> pa.ListArray:
    empty = np.empty((0, len(CHANNELS)))
    matrices = [
        array if array is not None and array.shape[1:] == empty.shape[1:] else empty
        for array in arrays
    ]
    steps = np.concatenate([empty, *matrices], dtype=np.float64)
    step_lists = to_list_array(steps.ravel(), np.full(len(steps), len(CHANNELS)))
    return to_list_array(
        step_lists,
        [len(matrix) for matrix in matrices],
        [matrix is empty for matrix in matrices],
    )


def _as_context_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.selectExpr("path as file_path", "content as npy_bytes")
