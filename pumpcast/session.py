"""SparkSession builder with defaults tuned for these jobs. The jobs do not require these settings."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps every id in state, so use RocksDB to let the state exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Epochs and micro-batches reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Loopback TCP adds tens of milliseconds of worker latency to every Python task. Use Unix domain sockets in local
# mode only, because temp directory paths on a cluster may exceed the socket path length limit.
LOCAL_DEFAULTS = (
    {"spark.python.unix.domain.socket.enabled": "true"}
    if sys.platform == "linux"
    else {}
)


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    local_config = (
        LOCAL_DEFAULTS if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("pumpcast").config(
        map={**DEFAULTS, **local_config, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
