"""Backtest glucose alerts by replaying a pump log with a forecast at every reading."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.arrow import to_list_array, to_tensor
from pumpcast.cluster import checkpoint, ship_package, get_shuffle_partitions
from pumpcast.domain import CHANNELS
from pumpcast.functions.arrays import collect_in_order
from pumpcast.model.forecaster import Forecaster
from pumpcast.model.sliding import SlidingForecaster
from pumpcast.operators.cleaning import reading_order, to_readings
from pumpcast.operators.numbering import number_rows
from pumpcast.sources.models import broadcast_models
from pumpcast.sources.tables import StoredTable

# Cases per segment. Patient histories are processed in segments so that they can be arbitrarily long.
STRETCH_CASES = 1024

_COUNT_COLUMNS = ("n_cases", "n_events", "n_warnings", "n_hits")
_OUTCOME_SCHEMA = f"ptid bigint, event_kind string, {' bigint, '.join(_COUNT_COLUMNS)} bigint, warned_at array<timestamp_ntz>"


def backtest_alerts(
    log_df: DataFrame, model: Forecaster, output: str, low: float, high: float
) -> DataFrame:
    """Write all warnings (``ptid``, ``ts``, ``event_kind``) to ``output``; return counts per patient and event kind.

    A case is a sliding window (context plus horizon) of a patient's readings with no null glucose; it may span days
    and gaps. It is an event if an actual glucose value in its horizon is below ``low`` or above ``high``, a warning
    if a predicted value is, and a hit if both are. A case whose last context reading already breaches a threshold
    is excluded for that event kind.
    """
    spark = log_df.sparkSession
    ship_package(spark)
    model_broadcast = broadcast_models(spark, [model])

    def evaluate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        [worker_model] = model_broadcast.value
        spec = worker_model.spec
        forecaster = SlidingForecaster(worker_model)
        origin_idx = spec.shape.context_len - 1
        glucose_idx = CHANNELS.index("glucose")
        for batch in batches:
            for row_idx in range(len(batch)):
                steps = to_tensor(batch["steps"][row_idx].values, len(CHANNELS))
                padded = np.pad(
                    steps, [(0, spec.shape.length), (0, 0)], constant_values=np.nan
                )
                windows = sliding_window_view(
                    padded, spec.shape.length, axis=0
                ).swapaxes(1, 2)
                starts = np.flatnonzero(
                    ~np.isnan(windows[..., glucose_idx]).any(axis=1)
                )
                actual, predicted = windows[
                    starts, origin_idx:, glucose_idx
                ], forecaster.forecast(steps, starts)
                actual_breach, predicted_breach = (
                    np.stack([values < low, values > high])
                    for values in (actual, predicted)
                )
                cases = ~actual_breach[..., 0]
                events = cases & actual_breach[..., 1:].any(axis=2)
                warnings = cases & predicted_breach.any(axis=2)
                counts = dict(
                    zip(
                        _COUNT_COLUMNS,
                        np.sum([cases, events, warnings, events & warnings], axis=2),
                    )
                )
                warning_times = batch["times"][row_idx].values.take(
                    starts[np.nonzero(warnings)[1]] + origin_idx
                )
                keys = {
                    "ptid": batch["ptid"].take([row_idx, row_idx]),
                    "event_kind": ["low", "high"],
                }
                yield pa.record_batch(
                    keys
                    | counts
                    | {"warned_at": to_list_array(warning_times, counts["n_warnings"])}
                )

    outcomes = checkpoint(
        _build_overlapping_segments(log_df, model.spec.shape.length).mapInArrow(
            evaluate_segments, _OUTCOME_SCHEMA
        )
    )
    StoredTable(spark, output).replace(
        outcomes.select("ptid", F.explode("warned_at").alias("ts"), "event_kind")
    )
    return outcomes.groupBy("ptid", "event_kind").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _build_overlapping_segments(log_df: DataFrame, case_length: int) -> DataFrame:
    """Build segments of ``times`` and ``steps`` that overlap so that each case is fully contained in exactly one."""
    readings = to_readings(log_df)
    numbered_df = number_rows(
        readings,
        ["ptid"],
        reading_order(readings),
        "place",
        sizes=log_df.groupBy("ptid").count(),
    )
    first_case = F.greatest(F.col("place") - case_length, F.lit(0))
    last_case = F.col("place") - 1
    segment_id = F.explode(
        F.sequence(
            F.floor(first_case / STRETCH_CASES), F.floor(last_case / STRETCH_CASES)
        )
    )
    return (
        numbered_df.select(
            "ptid",
            "place",
            "ts",
            F.array(*CHANNELS).alias("step"),
            segment_id.alias("stretch"),
        )
        .repartition(get_shuffle_partitions(log_df.sparkSession), "ptid", "stretch")
        .groupBy("ptid", "stretch")
        .agg(collect_in_order("place", F.struct("ts", "step")).alias("readings"))
        .selectExpr(
            "cast(ptid as bigint) as ptid",
            "readings.ts as times",
            "readings.step as steps",
        )
    )
