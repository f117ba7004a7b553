"""Streaming jobs that score forecast requests and context files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pumpcast.cluster import cached
from pumpcast.operators.scoring import Scorer
from pumpcast.operators.serving import (
    score_requests,
    forecast_by_length,
    resolve_requests,
)
from pumpcast.sources.contexts import find_unread_files
from pumpcast.sources.forecasts import read_forecasts, write_forecasts
from pumpcast.streaming.base import StreamJob, foreach_deduplicated_batch
from pumpcast.streaming.lookups import BucketedLookup


class RequestForecasts(StreamJob):
    """Scores each request once, no matter how late a retry arrives. Invalid requests produce error rows."""

    def __init__(
        self, spark: SparkSession, output: str, files: DataFrame, scorer: Scorer
    ) -> None:
        super().__init__(spark, output)
        self._scorer = scorer
        self._path = f"{output}/answers"
        self._files = BucketedLookup(
            files.select("file_path", "npy_bytes"), "file_path", f"{output}/contexts"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_deduplicated_batch(
            resolve_requests(stream), "request_id", self._answer
        )

    def result(self) -> DataFrame:
        return read_forecasts(self.spark, self._path)

    def _answer(self, requests: DataFrame, load_id: str) -> None:
        files = self._files.rows_for(requests, "resolved_path")
        write_forecasts(
            score_requests(requests, files, self._scorer), self._path, load_id
        )


class FolderForecasts(StreamJob):
    """Scores each incoming context file with the model that matches its length. Requires no state or shuffle."""

    def __init__(self, spark: SparkSession, output: str, scorer: Scorer) -> None:
        super().__init__(spark, output)
        self._scorer = scorer
        self._path = f"{output}/forecasts"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            forecast_by_length(stream, self._scorer)
            .writeStream.format("json")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        schema = "file_path string, model_id string, error string, predicted_cgm array<double>"
        return self.spark.read.json(self._path, schema)


class WatchedFolder(FolderForecasts):
    """A ``FolderForecasts`` for ``stream_context_files`` that also writes error rows for zero-byte files.

    Spark emits no row for an empty file, but does record it in the checkpoint's file source log for the batch.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return forecast_by_length(stream, self._scorer).writeStream.foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        return read_forecasts(self.spark, self._path)

    def _store(self, forecasts: DataFrame, batch_id: int) -> None:
        source_log_glob = (
            f"{self.output}/checkpoint/sources/0/{{{batch_id},{batch_id}.compact}}"
        )
        batch_files = forecasts.sparkSession.read.json(
            source_log_glob, "path string, batchId bigint"
        ).filter(f"batchId = {batch_id}")
        with cached(forecasts):
            rejected_df = forecast_by_length(
                find_unread_files(batch_files.select("path"), forecasts), self._scorer
            )
            write_forecasts(
                forecasts.unionByName(rejected_df), self._path, str(batch_id)
            )
