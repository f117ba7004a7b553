"""Incrementally load a table from its source, one calendar period at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.cluster import scratch_folder
from pumpcast.functions.digests import content_digest
from pumpcast.functions.timestamps import calendar_day
from pumpcast.sources.tables import Revision


def apply_calendar_loads(
    source_df: DataFrame,
    arrival_col: str,
    applied_revisions: list[Revision],
    apply_load: Callable[[DataFrame, str], None],
    period: str = "month",
) -> None:
    """Call ``apply_load(load, load_id)`` for each new or changed period of ``arrival_col``, oldest first.

    Each load contains all rows of its period, so an open period can be reloaded as more data arrives. The load id
    is a ``Revision`` keyed by the period's start date. ``applied_revisions`` lists the revisions already loaded.

    The source is scanned twice regardless of the number of periods: once to detect changes, and once to stage the
    changed periods. If the source is empty on the first run, one empty load is applied so that the table is created.
    """
    with_period_df = source_df.withColumn(
        "_period", F.trunc(calendar_day(arrival_col), period).cast("string")
    )
    period_digests = dict(
        with_period_df.groupBy("_period")
        .agg(content_digest(*source_df.columns))
        .collect()
    )
    latest_revisions = {
        revision.batch: revision for revision in sorted(applied_revisions)
    }
    pending_revisions = [
        Revision(
            period_start,
            (
                latest_revisions[period_start].number + 1
                if period_start in latest_revisions
                else 0
            ),
            digest,
        )
        for period_start, digest in sorted(period_digests.items())
        if period_start not in latest_revisions
        or latest_revisions[period_start].content != digest
    ]
    if not period_digests and not applied_revisions:
        apply_load(source_df, str(Revision("0001-01-01", 0, "0")))
    if not pending_revisions:
        return
    with scratch_folder(source_df.sparkSession) as staging_dir:
        changed_df = with_period_df.filter(
            F.col("_period").isin([revision.batch for revision in pending_revisions])
        )
        changed_df.write.parquet(f"{staging_dir}/loads", partitionBy="_period")
        for revision in pending_revisions:
            reader = source_df.sparkSession.read.schema(source_df.schema)
            apply_load(
                reader.parquet(f"{staging_dir}/loads/_period={revision.batch}"),
                str(revision),
            )
