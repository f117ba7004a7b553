"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pumpcast.cluster import scratch_folder, ship_package

# Compaction threshold, in directories, for tables that are read on every micro-batch.
COMPACT_AFTER = 32


class StreamJob(ABC):
    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or with ``availableNow`` if none is given."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.writer(stream)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.output}/checkpoint")
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last checkpoint and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


def foreach_deduplicated_batch(
    stream: DataFrame, id_column: str, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Deduplicate the stream on ``id_column`` and call ``write_batch(df, load_id)`` for each micro-batch.

    Seen IDs stay in Spark's state store indefinitely because a duplicate can arrive at any time.
    """
    spark = stream.sparkSession
    ship_package(spark)

    @F.arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        """Flag the first occurrence of each ID in an Arrow batch.

        Streaming deduplication has no map-side step, so a retry storm would otherwise be shuffled to a single task.
        """
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch updates the state exactly once, even if ``write_batch`` reads it twice or skips it.
        # It also moves the rows to the job's own session, since a stateful stream disables AQE in its cloned session.
        with scratch_folder(spark) as temp_dir:
            batch_df.write.parquet(f"{temp_dir}/new")
            write_batch(
                spark.read.schema(batch_df.schema).parquet(f"{temp_dir}/new"),
                str(batch_id),
            )

    return (
        stream.filter(is_first_occurrence(id_column))
        .dropDuplicates([id_column])
        .writeStream.foreachBatch(process_batch)
    )
