"""A static lookup table, hash-partitioned so that each micro-batch reads only the buckets containing its keys."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.columns import is_one_of
from pumpcast.functions.digests import content_digest
from pumpcast.sources.files import file_version
from pumpcast.sources.tables import StoredTable

_BUCKET_COLUMN = "bucket_no"


class BucketedLookup:
    """A copy of ``df`` at ``path``, partitioned by a hash of ``key`` into as many buckets as ``df`` has partitions.

    The copy is rebuilt only when the source changes. A single-partition source is used directly.
    """

    def __init__(self, df: DataFrame, key: str, path: str) -> None:
        self._rows = df
        self._n_buckets = df.rdd.getNumPartitions()
        if self._n_buckets <= 1:
            return
        table = StoredTable(df.sparkSession, path, partition_by=[_BUCKET_COLUMN])
        fingerprint = _source_fingerprint(df)
        if not table.exists() or table.notes()["source"] != fingerprint:
            bucketed_df = df.withColumn(
                _BUCKET_COLUMN, self._bucket_of(key)
            ).repartition(_BUCKET_COLUMN)
            table.replace(
                bucketed_df, {"source": fingerprint, "n_buckets": self._n_buckets}
            )
        self._rows = table.read()
        self._n_buckets = table.notes()["n_buckets"]

    def rows_for(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Return all rows in the buckets that ``batch_df[key]`` hashes to, including rows with other keys."""
        if self._n_buckets <= 1:
            return self._rows
        buckets = (
            batch_df.filter(F.isnotnull(key))
            .agg(F.collect_set(self._bucket_of(key)))
            .first()[0]
        )
        return self._rows.filter(is_one_of(_BUCKET_COLUMN, buckets)).drop(
            _BUCKET_COLUMN
        )

    def _bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._n_buckets))


def _source_fingerprint(df: DataFrame) -> str:
    """Return a digest of the source file metadata, or of the rows if ``df`` is not read directly from files."""
    try:
        source_df = df.select(file_version().alias("file"))
    except AnalysisException:
        source_df = df
    return source_df.agg(content_digest(*source_df.columns)).first()[0]
