"""Cluster utilities: shared storage, reliable checkpoints and distribution of this package to workers."""

from __future__ import annotations

import atexit
import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pumpcast.sources.files import Folder

T = TypeVar("T")

_SETUP_LOCK = threading.RLock()
_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or _create_temp_dir())
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if provided, otherwise a unique path in the shared directory."""
    return output or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage that is deleted when the ``with`` block exits."""
    with Folder(spark, get_shared_dir(spark)).temporary_child() as path:
        yield path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Use it for shuffles that AQE must not coalesce because their size in bytes does not reflect their compute cost.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless it was already loaded from an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        shared_dir = Folder(spark, get_shared_dir(spark))
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        shared_dir.write(archive_name, buffer.getvalue())
        sc.addPyFile(f"{shared_dir.path}/{archive_name}")
        _CONTEXTS_WITH_PACKAGE.add(sc)


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently so that one job's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def writing_behind(
    spark: SparkSession,
) -> Iterator[Callable[[Iterable[Callable[[], object]]], None]]:
    """Yield a function that submits writes asynchronously, so that the cluster is not idle while they run.

    Each call first waits for the previous call's writes, as does exiting the block. Both propagate write errors.
    """
    with ThreadPoolExecutor(1) as pool:
        pending = pool.submit(lambda: None)

        def submit_writes(writes: Iterable[Callable[[], object]]) -> None:
            nonlocal pending
            pending.result()
            pending = pool.submit(
                inheritable_thread_target(spark)(run_concurrently), spark, writes
            )

        yield submit_writes
        pending.result()


def _create_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="pumpcast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
