"""Streaming jobs that keep readings and training windows up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pumpcast.domain import WindowShape
from pumpcast.jobs.ingest import accepted, quarantined, with_status
from pumpcast.jobs.window_store import WindowStore
from pumpcast.operators.cleaning import as_readings, with_device_time
from pumpcast.sources.exports import EXPORT_HEADER, parse_export
from pumpcast.streaming.base import COMPACT_AFTER, StreamJob

_LINE_SCHEMA = """line_text string, reason string, ptid bigint, ts timestamp_ntz, log_date date, glucose double,
    basal double, meal double, bolus double, status string"""


class CleanReadings(StreamJob):
    """Parses export lines into readings. Malformed lines and invalid timestamps are quarantined with a reason."""

    def __init__(
        self, spark: SparkSession, output: str, header: str = EXPORT_HEADER
    ) -> None:
        super().__init__(spark, output)
        self._header = header
        self._path = f"{output}/readings"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed_df = with_device_time(parse_export(stream, self._header))
        validated_df = parsed_df.withColumn(
            "reason", F.coalesce("reason", F.when(F.isnull("ts"), "bad_devicedttm"))
        )
        readings = with_status(as_readings(validated_df, keep=["line_text", "reason"]))
        return (
            readings.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        return accepted(self._stored())

    def quarantine(self) -> DataFrame:
        return quarantined(self._stored())

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_LINE_SCHEMA).parquet(self._path)


class LiveWindows(StreamJob):
    """Builds training windows from a pump feed and updates them when late readings arrive.

    Late data can affect any past day, so the readings are kept in a table rather than in streaming state.
    """

    def __init__(
        self, spark: SparkSession, output: str, shape: WindowShape = WindowShape()
    ) -> None:
        super().__init__(spark, output)
        self.store = WindowStore(spark, output, shape)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store.apply(batch_df, str(batch_id))
            self.store.compact(when_over=COMPACT_AFTER)

        return stream.writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        return self.store.windows().drop("last_load")
