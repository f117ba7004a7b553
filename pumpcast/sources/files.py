"""Utilities for directories and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_WRITE_BYTES = 2**22


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip files older than a week."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def file_version() -> Column:
    """Return a struct with the path, size and modification time of each row's source file."""
    return F.struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def count_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths out of the JVM."""
    return len(df._jdf.inputFiles())


def listed_files(df: DataFrame) -> DataFrame:
    """Return one ``uri`` row per input file of ``df``, including zero-byte files. The listing stays in the JVM."""
    spark = df.sparkSession
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = spark._jsparkSession.createDataset(
        to_scala_seq(df._jdf.inputFiles()), string_encoder
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield matching names in descending order. Each takes several JVM calls, so stop early where possible."""
        entries = self._fs.globStatus(self._child(pattern))
        for i in reversed(range(0 if entries is None else len(entries))):
            yield entries[i].getPath().getName()

    def read(self, name: str) -> bytes:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            for offset in range(0, len(content), _WRITE_BYTES):
                stream.write(content[offset : offset + _WRITE_BYTES])
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename a fully written file or directory. ``target`` must not already exist."""
        if not self._fs.rename(self._child(source), self._child(target)):
            raise OSError(f"could not create {self.path}/{target}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        temp_dir = self._child(name)
        self._fs.mkdirs(temp_dir)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(temp_dir, True)

    def _child(self, name: str):
        return self._as_path(self._root, name)
