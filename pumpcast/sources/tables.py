"""Output tables with atomic commits and idempotent loads.

A plain ``overwrite`` deletes the old output before the new one exists, and a plain ``append`` duplicates a
replayed load. Instead, each write goes to a new directory, ``<table>/commit_no=<n>``, and becomes visible only once
its commit marker exists in ``<table>/_commits``. Files are never modified or deleted. Concurrent writers are not
supported.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pumpcast.operators.joins import broadcast_if_small, null_safe_join
from pumpcast.sources.files import Folder

_COMMIT_COLUMN = "commit_no"
_COMMIT_DIR_GLOB = f"{_COMMIT_COLUMN}=*"
_LOAD_ID_COLUMN = "load_id"


class Revision(NamedTuple):
    """A load id for one version of a batch that may be reloaded with different rows, such as an incomplete month."""

    batch: str
    number: int
    content: str

    def __str__(self) -> str:
        return f"{self.batch}@{self.number}@{self.content}"


def parse_batch_id(load_id: str) -> str:
    return load_id.partition("@")[0]


class _Commit(NamedTuple):
    number: int
    mode: str
    load_id: str

    @classmethod
    def from_marker(cls, name: str) -> _Commit:
        number, mode, load_id = name.removesuffix(".json").split("-", 2)
        return cls(int(number), mode, unquote(load_id))

    @property
    def marker(self) -> str:
        return f"{self.number:010d}-{self.mode}-{quote(self.load_id, safe='')}.json"


class StoredTable:
    """A table that supports full overwrites and appends. Writes with an already committed ``load_id`` are skipped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping | None = None,
    ) -> None:
        self._spark, self._format = spark, file_format
        self._write_options = {
            "partitionBy": list(partition_by) or None,
            **(options or {}),
        }
        self._data = Folder(spark, path)
        self._markers = Folder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return any(self._commits())

    def has_load(self, load_id: str) -> bool:
        return bool(self._commits_of(load_id))

    def revisions(self) -> list[Revision]:
        """Return the committed revisions, newest first."""
        parts = (
            commit.load_id.split("@")
            for commit in self._commits(quote("*@*@*.json", safe="*"))
        )
        return [
            Revision(batch, int(number), content) for batch, number, content in parts
        ]

    def replace(
        self,
        data: DataFrame | pa.Table,
        notes: Mapping | None = None,
        load_id: str | None = None,
    ) -> None:
        """Overwrite the table with ``data``. ``notes`` is a small amount of JSON metadata saved in the same commit.

        An Arrow table is written directly as a single Parquet file, without running a Spark job.
        """
        self._write(data, "replace", load_id, notes)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        self._write(df, "append", load_id, None)

    def read(self) -> DataFrame:
        return self._current()

    def read_load(self, load_id: str) -> DataFrame:
        return self._scan(self._commits_of(load_id)).drop(_COMMIT_COLUMN)

    def notes(self) -> dict:
        return self._description(self._live()[-1])["notes"]

    def compact(self, when_over: int = 1) -> None:
        """Rewrite the table as a single commit if it has more than ``when_over`` active commits."""
        if len(self._live()) > when_over:
            self.replace(self._current(), self.notes())

    def folders(self) -> list[str]:
        """Return the Spark output directories of the active commits, for tools that read the files directly."""
        return [self._folder(commit) for commit in self._live()]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted directories, which a retention job can delete while no write is running."""
        return sorted(
            {f"{self._data.path}/{name}" for name in self._data.names(_COMMIT_DIR_GLOB)}
            - set(self.folders())
        )

    def _current(self) -> DataFrame:
        """Return the current snapshot with all stored columns."""
        return self._scan(self._live()).drop(_COMMIT_COLUMN)

    def _write(
        self,
        data: DataFrame | pa.Table,
        mode: str,
        load_id: str | None,
        notes: Mapping | None,
    ) -> None:
        if load_id and self.has_load(load_id):
            return
        # Increment from the latest directory rather than the latest marker to skip directories left by failed writes.
        latest_dir = next(self._data.names(_COMMIT_DIR_GLOB), "0")
        commit = _Commit(int(latest_dir.rpartition("=")[2]) + 1, mode, load_id or "")
        if isinstance(data, pa.Table):
            buffer = io.BytesIO()
            schema = from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
            pq.write_table(data, buffer, use_dictionary=False)
            Folder(self._spark, self._folder(commit)).write(
                "part-00000.parquet", buffer.getvalue()
            )
        else:
            schema = data.schema
            data.write.save(self._folder(commit), self._format, **self._write_options)
        metadata = {"schema": schema.jsonValue(), "notes": dict(notes or {})}
        self._markers.write(commit.marker, json.dumps(metadata).encode())

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType.fromJson(self._description(commits[-1])["schema"]).add(
            _COMMIT_COLUMN, "long"
        )
        paths = [self._folder(commit) for commit in commits]
        return self._spark.read.load(
            paths, self._format, schema, basePath=self._data.path
        ).select(schema.names)

    def _live(self) -> list[_Commit]:
        """Return the active commits, oldest first: the latest overwrite and all subsequent appends."""
        active_commits = []
        for commit in self._commits():
            active_commits.append(commit)
            if commit.mode == "replace":
                break
        if not active_commits:
            raise FileNotFoundError(f"no finished write in {self._data.path}")
        return active_commits[::-1]

    def _commits(self, pattern: str = "*.json") -> Iterator[_Commit]:
        """Iterate over the commits whose markers match ``pattern``, newest first."""
        return map(_Commit.from_marker, self._markers.names(pattern))

    def _commits_of(self, load_id: str) -> list[_Commit]:
        return [
            commit
            for commit in self._commits(f"*-{quote(load_id, safe='')}.json")
            if commit.load_id == load_id
        ]

    def _folder(self, commit: _Commit) -> str:
        return f"{self._data.path}/{_COMMIT_COLUMN}={commit.number:010d}"

    def _description(self, commit: _Commit) -> dict:
        return json.loads(self._markers.read(commit.marker))


class RevisedTable(StoredTable):
    """A table of appended loads in which each ``Revision`` supersedes earlier revisions of the same batch."""

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        super().append(df.withColumn(_LOAD_ID_COLUMN, F.lit(load_id or "")), load_id)

    def read(self) -> DataFrame:
        return self._current().drop(_LOAD_ID_COLUMN)

    def _current(self) -> DataFrame:
        latest_by_batch = {}
        superseded_ids = [
            str(rev)
            for rev in self.revisions()
            if latest_by_batch.setdefault(rev.batch, rev) != rev
        ]
        return super()._current().where(~F.col(_LOAD_ID_COLUMN).isin(superseded_ids))


class KeyedTable(StoredTable):
    """A merge-on-read table in which upserted rows replace earlier rows with the same key.

    An upsert writes only the incoming rows, regardless of table size. Merging versions costs one shuffle per read
    until the table is compacted. With ``newest_by``, the version with the highest values in those columns is kept,
    regardless of load order. With ``wide_rows``, only the keys are shuffled to find stale versions, and the full
    rows avoid a shuffle as long as the stale keys are few enough to broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        wide_rows: bool = False,
    ) -> None:
        super().__init__(spark, path, partition_by)
        self._key = list(key)
        self._newest_by = [*newest_by, _COMMIT_COLUMN]
        self._wide_rows = wide_rows

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Upsert ``df``, which must contain one version per key, unless ``load_id`` is already committed."""
        self.append(df, load_id)

    def read_part(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read a subset of keys. ``key_filter`` runs before the merge and must keep every version of those keys."""
        commits = self._live()
        versions = key_filter(self._scan(commits))
        if len(commits) == 1:
            return versions.drop(_COMMIT_COLUMN)
        window_spec = Window.partitionBy(self._key).orderBy(
            [F.desc(name) for name in self._newest_by]
        )
        ranked = versions.withColumn("_age", F.rank().over(window_spec))
        if not self._wide_rows:
            return ranked.where("_age = 1").drop(_COMMIT_COLUMN, "_age")
        stale = ranked.where("_age > 1").select(*self._key, _COMMIT_COLUMN)
        return null_safe_join(
            versions, broadcast_if_small(stale), stale.columns, "left_anti"
        ).drop(_COMMIT_COLUMN)

    def _current(self) -> DataFrame:
        return self.read_part(lambda versions: versions)


def read_any_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot if ``path`` is a ``StoredTable``, otherwise read it as plain Parquet."""
    is_stored_table = any(Folder(spark, path).names(_COMMIT_DIR_GLOB))
    return (
        StoredTable(spark, path).read() if is_stored_table else spark.read.parquet(path)
    )
