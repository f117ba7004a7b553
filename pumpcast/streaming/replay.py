"""Replay a stored table as a stream of micro-batches, without modifying its rows.

Replay is incremental: the table may grow between runs, and each run delivers only the new rows.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.sources.files import Folder, count_files, file_stream, file_version

_IN_PLACE_MARKER = "streamed-in-place"


def replay(
    source_df: DataFrame, path: str, landing_path: str, n_batches: int = 3
) -> DataFrame:
    """Stream the columns of ``source_df``, a scan of the Parquet table at ``path``.

    A table with at least ``n_batches`` files is streamed in place and must then grow only by appending files.
    Otherwise it is copied to ``landing_path`` as smaller files. The mode chosen on the first run is recorded
    there and reused, because the checkpoint depends on it.
    """
    landing_dir = Folder(source_df.sparkSession, landing_path)
    n_files = count_files(source_df)
    if n_files >= n_batches and not any(
        landing_dir.names(f"{{sources,{_IN_PLACE_MARKER}}}")
    ):
        landing_dir.write(_IN_PLACE_MARKER, path.encode())
    if not any(landing_dir.names(_IN_PLACE_MARKER)):
        return _land_and_stream(source_df, landing_dir, "parquet", n_batches)
    if (recorded_path := landing_dir.read(_IN_PLACE_MARKER).decode()) != path:
        raise ValueError(f"this output follows the table {recorded_path}, not {path}")
    return file_stream(
        source_df.sparkSession, max(1, math.ceil(n_files / n_batches))
    ).load(path, "parquet", source_df.schema)


def replay_export(lines: DataFrame, landing_path: str, n_batches: int = 3) -> DataFrame:
    """Write archived export lines to ``landing_path`` as text files and stream them."""
    return _land_and_stream(
        lines.select("line_text"),
        Folder(lines.sparkSession, landing_path),
        "text",
        n_batches,
    )


def _land_and_stream(
    source_df: DataFrame, landing_dir: Folder, file_format: str, n_batches: int
) -> DataFrame:
    """Write new rows as an incremental load, with about one file per core per batch, and stream all loads.

    Each load is committed by an atomic rename. Its name identifies the manifest of source files landed so far.
    """
    spark = source_df.sparkSession
    manifest_id = uuid.uuid4().hex
    loads_glob = f"{landing_dir.path}/load-*"
    tagged_df = source_df.select("*", file_version().alias("_file"))
    file_row_counts = tagged_df.groupBy("_file").count()

    def read_manifest(name: str) -> DataFrame:
        return spark.read.schema(file_row_counts.schema).parquet(
            f"{landing_dir.path}/sources/{name}"
        )

    file_row_counts.write.parquet(f"{landing_dir.path}/sources/{manifest_id}")
    load_number = 0
    new_df = source_df
    new_files = read_manifest(manifest_id)
    if latest_load := next(landing_dir.names("load-*"), None):
        _, load_number, previous_manifest_id = latest_load.split("-")
        new_files = new_files.exceptAll(read_manifest(previous_manifest_id))
    n_rows, min_mtime = new_files.agg(
        F.sum("count"), F.min(F.unix_micros("_file.file_modification_time"))
    ).first()
    if latest_load and n_rows:
        if (
            read_manifest(previous_manifest_id)
            .exceptAll(read_manifest(manifest_id))
            .count()
        ):
            # A source file was rewritten, so fall back to a row-level diff to find the new rows.
            new_df = source_df.exceptAll(
                spark.read.load(loads_glob, file_format, source_df.schema)
            )
        else:
            recent_df = tagged_df.filter(
                F.col("_file.file_modification_time")
                >= F.timestamp_micros(F.lit(min_mtime))
            )
            new_df = recent_df.join(new_files, "_file", "left_semi").drop("_file")

    n_files = n_batches * spark.sparkContext.defaultParallelism
    if n_rows or not latest_load:
        rows_per_file = math.ceil((n_rows or 1) / n_files)
        n_files = math.ceil((n_rows or 1) / rows_per_file)
        new_df.write.save(
            f"{landing_dir.path}/draft-{manifest_id}",
            file_format,
            maxRecordsPerFile=rows_per_file,
        )
        landing_dir.rename(
            f"draft-{manifest_id}", f"load-{int(load_number) + 1:010d}-{manifest_id}"
        )
    return file_stream(spark, math.ceil(n_files / n_batches)).load(
        loads_glob, file_format, source_df.schema
    )
