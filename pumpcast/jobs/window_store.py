"""A window table updated incrementally from new and late-arriving uploads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint
from pumpcast.domain import DAY_KEY, WINDOW_KEY, WindowShape
from pumpcast.functions.columns import is_one_of
from pumpcast.functions.timestamps import epoch_day
from pumpcast.operators.cleaning import to_readings
from pumpcast.operators.joins import broadcast_by_row_count, null_safe_join, union_all
from pumpcast.operators.windows import cut_blocks, number_readings, only_windows
from pumpcast.sources.tables import KeyedTable, RevisedTable, parse_batch_id

# Stored readings are partitioned into periods of this many days and sorted by day within each file.
PERIOD_DAYS = 28


class WindowStore:
    """Stores all readings and recomputes windows only for the patient-days affected by a load.

    A late-arriving reading may shift, add or invalidate its day's windows. As long as readings are only added, a full
    block stays full, so upserting invalid blocks as well is enough to tombstone the windows they replace.
    """

    def __init__(
        self, spark: SparkSession, path: str, shape: WindowShape = WindowShape()
    ) -> None:
        self._shape = shape
        self._readings = RevisedTable(
            spark, f"{path}/readings", partition_by=["period_no"]
        )
        self.blocks = KeyedTable(
            spark, f"{path}/blocks", key=WINDOW_KEY, wide_rows=True
        )

    def apply(self, raw_log: DataFrame, load_id: str) -> None:
        """Merge a load of raw log rows. Completed loads are skipped and interrupted loads are resumed.

        If the id is a ``Revision``, the load replaces earlier loads of the same batch.
        """
        if self.blocks.has_load(load_id):
            return
        batch_id = parse_batch_id(load_id)
        readings = to_readings(raw_log).withColumns(
            {"day_no": epoch_day("log_date"), "batch": F.lit(batch_id)}
        )
        readings = readings.withColumn(
            "period_no", F.floor(F.col("day_no") / PERIOD_DAYS)
        )
        self._readings.append(
            readings.sortWithinPartitions("period_no", "day_no", "ptid"), load_id
        )

        other_revisions = [
            revision
            for revision in self._readings.revisions()
            if str(revision) != load_id
        ]
        batch_load_ids = [
            load_id,
            *(
                str(revision)
                for revision in other_revisions
                if revision.batch == batch_id
            ),
        ]
        affected_days = checkpoint(
            union_all(map(self._readings.read_load, batch_load_ids))
            .select(*DAY_KEY, "day_no")
            .distinct()
        )
        counts_by_day = dict(affected_days.groupBy("day_no").count().collect())
        affected_days = broadcast_by_row_count(
            affected_days, sum(counts_by_day.values())
        )
        partition_filter = is_one_of(
            "period_no", {day_no // PERIOD_DAYS for day_no in counts_by_day}
        )
        candidate_readings = self._readings.read().filter(
            partition_filter & is_one_of("day_no", counts_by_day)
        )
        affected_readings = null_safe_join(
            candidate_readings, affected_days, affected_days.columns, "left_semi"
        )

        blocks = number_readings(
            affected_readings,
            partial(cut_blocks, shape=self._shape),
            candidate_readings.groupBy(*DAY_KEY).count(),
        )
        blocks = blocks.filter(F.col("n_readings") == self._shape.length)
        if any(revision.batch >= batch_id for revision in other_revisions):
            self.blocks.upsert(
                self._out_of_turn(checkpoint(blocks), affected_readings, affected_days),
                load_id,
            )
        else:
            self.blocks.upsert(blocks.withColumn("last_load", F.lit(batch_id)), load_id)

    def windows(self) -> DataFrame:
        """Return the current windows. ``last_load`` is the latest batch with a reading for the patient-day."""
        return only_windows(self.blocks.read(), keep=["last_load"])

    def compact(self, when_over: int = 1) -> None:
        """Compact the load directories if there are more than ``when_over``, making ``windows`` a plain scan."""
        self._readings.compact(when_over)
        self.blocks.compact(when_over)

    def _out_of_turn(
        self, blocks: DataFrame, affected_readings: DataFrame, affected_days: DataFrame
    ) -> DataFrame:
        """Build the rows to upsert for a replacement or out-of-order load.

        Such a load may not be the latest for its days and may remove readings, so ``last_load`` is recomputed and
        blocks that no longer exist get tombstones.
        """
        updates = null_safe_join(
            blocks,
            affected_readings.groupBy(*DAY_KEY).agg(F.max("batch").alias("last_load")),
            DAY_KEY,
        )
        if not self.blocks.exists():
            return updates
        existing_keys = null_safe_join(
            self.blocks.read().select(*WINDOW_KEY), affected_days, DAY_KEY, "left_semi"
        )
        tombstones = null_safe_join(
            existing_keys, blocks, WINDOW_KEY, "left_anti"
        ).withColumn("is_window", F.lit(False))
        return updates.unionByName(tombstones, allowMissingColumns=True)
