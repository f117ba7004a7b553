"""Streaming jobs that maintain one up-to-date row per patient.

A patient's state consists of a few aggregates and their most recent readings. Each micro-batch is pre-aggregated
to that state before the shuffle, which a stateful operator could not do for a hot key with a third of the feed.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pumpcast.cluster import cached, checkpoint, get_shuffle_partitions
from pumpcast.domain import InsulinAction
from pumpcast.functions.columns import is_one_of
from pumpcast.functions.insulin import active_insulin, bolus_series
from pumpcast.model.forecaster import Forecaster
from pumpcast.operators.cleaning import reading_order, to_readings
from pumpcast.operators.joins import broadcast_by_row_count, null_safe_join
from pumpcast.operators.recent import latest_contexts, merge_recent, recent_readings
from pumpcast.operators.scoring import Scorer
from pumpcast.sources.files import Folder
from pumpcast.sources.tables import KeyedTable
from pumpcast.streaming.base import COMPACT_AFTER, StreamJob

_BUCKET_COLUMN = "bucket_no"


class _PatientJob(StreamJob):
    """Stores patient state in hash buckets. The bucket count is fixed at the first run's shuffle partition count."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._patients = KeyedTable(
            spark, f"{output}/patients", key=["ptid"], partition_by=[_BUCKET_COLUMN]
        )
        output_dir = Folder(spark, output)
        if not any(output_dir.names("n_buckets")):
            output_dir.write("n_buckets", str(get_shuffle_partitions(spark)).encode())
        self._bucket = F.pmod(
            F.xxhash64("ptid"), F.lit(int(output_dir.read("n_buckets")))
        )

    @abstractmethod
    def _update(self, readings: DataFrame, load_id: str) -> None:
        """Upsert the state of each patient affected by ``readings``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._update(to_readings(batch_df), str(batch_id))
            self._patients.compact(when_over=COMPACT_AFTER)

        return stream.writeStream.foreachBatch(process_batch)

    def _with_stored(self, updates_df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct with the table's current values for the same columns, or null for a new patient."""
        stored_df = updates_df.limit(0)
        if self._patients.exists():
            updates_df = checkpoint(updates_df)
            n_patients, buckets = updates_df.agg(
                F.count("*"), F.collect_set(self._bucket)
            ).first()
            patient_ids = broadcast_by_row_count(updates_df.select("ptid"), n_patients)
            stored_df = self._patients.read_part(
                lambda versions: null_safe_join(
                    versions.filter(is_one_of(_BUCKET_COLUMN, buckets)),
                    patient_ids,
                    ["ptid"],
                    "left_semi",
                )
            )
        return null_safe_join(
            updates_df,
            stored_df.select("ptid", F.struct(*updates_df.columns).alias("stored")),
            ["ptid"],
            "left",
        )

    def _store(self, patients: DataFrame, load_id: str) -> None:
        self._patients.upsert(
            patients.withColumn(_BUCKET_COLUMN, self._bucket).repartition(
                _BUCKET_COLUMN
            ),
            load_id,
        )


class CurrentInsulin(_PatientJob):
    """Tracks each patient's reading count, latest timestamp, latest glucose and insulin on board."""

    def __init__(
        self, spark: SparkSession, output: str, insulin: InsulinAction = InsulinAction()
    ) -> None:
        super().__init__(spark, output)
        self._insulin = insulin

    def result(self) -> DataFrame:
        return self._patients.read().select(
            "ptid", "n_readings", "last_ts", "last_glucose", "iob"
        )

    def _update(self, readings: DataFrame, load_id: str) -> None:
        measurement = F.when(
            F.isnotnull("glucose"),
            F.struct(*reading_order(readings), F.col("glucose").alias("value")),
        )
        with cached(readings):
            totals_df = readings.groupBy("ptid").agg(
                F.count("*").alias("n_readings"), F.max(measurement).alias("measured")
            )
            updates_df = null_safe_join(
                totals_df, recent_readings(readings, self._insulin.steps), ["ptid"]
            )
            merged_df = self._with_stored(updates_df).select(
                "ptid",
                F.expr("n_readings + coalesce(stored.n_readings, 0)").alias(
                    "n_readings"
                ),
                F.greatest("measured", "stored.measured").alias("measured"),
                merge_recent("recent", "stored.recent", self._insulin.steps).alias(
                    "recent"
                ),
            )
            derived_columns = {
                "last_ts": F.element_at("recent.ts", -1),
                "last_glucose": F.col("measured.value"),
                "iob": active_insulin(bolus_series("recent.step"), self._insulin),
            }
            self._store(merged_df.withColumns(derived_columns), load_id)


class LiveForecasts(_PatientJob):
    """Recomputes each patient's next-hour forecast whenever a batch changes their context."""

    def __init__(self, spark: SparkSession, output: str, model: Forecaster) -> None:
        super().__init__(spark, output)
        self._spec = model.spec
        self._scorer = Scorer(spark, [[model]])

    def result(self) -> DataFrame:
        return self._patients.read().select("ptid", "last_ts", "error", "predicted_cgm")

    def _update(self, readings: DataFrame, load_id: str) -> None:
        context_len = self._spec.shape.context_len
        merged_df = self._with_stored(recent_readings(readings, context_len))
        merged_df = merged_df.withColumn(
            "recent", merge_recent("recent", "stored.recent", context_len)
        )
        changed_df = merged_df.filter("recent is distinct from stored.recent").select(
            "ptid", "recent"
        )
        contexts = latest_contexts(changed_df, context_len).withColumn(
            "model_id", F.lit(self._spec.model_id)
        )
        self._store(self._scorer.score(contexts), load_id)
