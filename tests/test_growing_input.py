"""Test incremental queries by rerunning them against the same output as new input arrives."""

import shutil
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from pumpcast.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    streams,
    streams_sql,
)
from pumpcast.sources.catalog import SCHEMAS, table_path
from pumpcast.sources.files import file_stream
from pumpcast.sources.tables import RevisedTable
from pumpcast.streaming.lookups import BucketedLookup
from pumpcast.streaming.patients import CurrentInsulin
from tests.builders import MIDNIGHT, log_rows
from tests.compare import assert_same_rows, rows, run_sql
from tests.odd_tables import write_tables

INCREMENTAL_QUERIES = {
    streams.stream_clean_readings: ("export_lines", streams_sql.STREAM_CLEAN_READINGS),
    streams.stream_windows: ("device_log", streams_sql.STREAM_WINDOWS),
    streams.stream_current_iob: ("device_log", streams_sql.STREAM_CURRENT_IOB),
    streams.stream_live_forecasts: ("device_log", None),
    streams.stream_forecast_requests: ("forecast_requests", None),
    streams.stream_context_folder: ("context_files", None),
    streams.stream_error_monitor: ("forecast_log", streams_sql.STREAM_ERROR_MONITOR),
    datasets.refresh_windows: ("device_log", datasets_sql.REFRESH_WINDOWS),
    evaluation.append_scored_batches: (
        "forecast_log",
        evaluation_sql.APPEND_SCORED_BATCHES,
    ),
    evaluation.upsert_latest_forecasts: (
        "forecast_log",
        evaluation_sql.UPSERT_LATEST_FORECASTS,
    ),
}


@contextmanager
def rows_scanned(spark, folder):
    """Yield a list that is filled on exit with the row count of each scan of ``folder``, from Spark's SQL metrics."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def iter_scala_seq(seq):
        return (seq.apply(i) for i in range(seq.size()))

    start_id = run_marker_query()
    yield counts
    for execution_id in (
        i
        for i in range(start_id, run_marker_query())
        if status_store.execution(i).isDefined()
    ):
        for node in iter_scala_seq(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan") and str(folder) in node.desc():
                [metric] = (
                    m
                    for m in iter_scala_seq(node.metrics())
                    if m.name() == "number of output rows"
                )
                value = status_store.executionMetrics(execution_id).get(
                    metric.accumulatorId()
                )
                counts.append(
                    int(value.get().replace(",", "")) if value.isDefined() else 0
                )


@pytest.fixture(autouse=True)
def whole_paths(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize("query", INCREMENTAL_QUERIES)
def test_incremental_runs_match_full_rebuild(spark, odd_dir, tmp_path, query):
    """Source rows are in random order, so each new file overlaps the months and days of earlier files."""
    (name, sql), data_dir, output_dir = (
        INCREMENTAL_QUERIES[query],
        tmp_path / "tables",
        tmp_path / "output",
    )
    shutil.copytree(odd_dir, data_dir, ignore=shutil.ignore_patterns(f"{name}.*"))
    (data_dir / f"{name}.parquet").mkdir()
    source = pq.read_table(table_path(odd_dir, name))
    for new_files in ([0], [1], [2, 3]):
        for file_no in new_files:
            pq.write_table(
                source[file_no::4], data_dir / f"{name}.parquet" / f"{file_no}.parquet"
            )
        query(spark, str(data_dir), str(output_dir))
    commits_before = set(output_dir.rglob("_commits/*")) | set(
        output_dir.rglob("commits/*")
    )
    result_df = query(spark, str(data_dir), str(output_dir))
    assert (
        set(output_dir.rglob("_commits/*")) | set(output_dir.rglob("commits/*"))
        == commits_before
    )
    assert_same_rows(result_df, run_sql(sql, odd_dir) if sql else query(spark, odd_dir))
    if query is evaluation.upsert_latest_forecasts:
        quarantine_sql = (
            f"SELECT * FROM forecast_log WHERE ({evaluation_sql.IS_USABLE}) IS NOT TRUE"
        )
        assert_same_rows(
            RevisedTable(spark, f"{output_dir}/quarantine").read(),
            run_sql(quarantine_sql, odd_dir),
        )


def test_picks_up_new_rows_when_single_file_table_is_overwritten(
    spark, odd_dir, tmp_path
):
    lines = pq.read_table(table_path(odd_dir, "export_lines"))
    for n_lines in (0, 700, len(lines)):
        pq.write_table(lines[:n_lines], table_path(str(tmp_path), "export_lines"))
        result_df = streams.stream_clean_readings(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_CLEAN_READINGS, odd_dir))


def test_refresh_removes_stale_windows_for_corrected_month(spark, tmp_path):
    january = log_rows([100.0] * 150, received_at=MIDNIGHT)
    february = log_rows(
        [90.0],
        start=datetime(2024, 1, 5, 23),
        first_recid=500,
        received_at=datetime(2024, 2, 1),
    )
    for n_rows in (150, 80, 150):
        data_dir = write_tables(tmp_path, {"device_log": january[:n_rows] + february})
        result_df = datasets.refresh_windows(spark, data_dir, f"{tmp_path}/output")
        assert_same_rows(result_df, run_sql(datasets_sql.REFRESH_WINDOWS, data_dir))


def test_backfill_scans_source_twice_regardless_of_month_count(spark, tmp_path):
    log = [
        {"forecast_id": n, "scored_at": datetime(2024, 1 + n % 6, 1)} for n in range(60)
    ]
    data_dir = write_tables(tmp_path, {"forecast_log": log})
    with rows_scanned(spark, table_path(data_dir, "forecast_log")) as counts:
        evaluation.append_scored_batches(spark, data_dir)
    assert counts == [60, 60]


def test_small_batch_scans_only_affected_patient_bucket(spark, tmp_path):
    job = CurrentInsulin(spark, f"{tmp_path}/output")
    for n_patients in (400, 1):
        (tmp_path / f"in/{n_patients}").mkdir(parents=True)
        log = [row for ptid in range(n_patients) for row in log_rows([100.0], ptid)]
        write_tables(tmp_path / f"in/{n_patients}", {"device_log": log})
        with rows_scanned(spark, tmp_path / "output/patients") as counts:
            result_df = job.catch_up(
                file_stream(spark, 1)
                .schema(SCHEMAS["device_log"])
                .parquet(f"{tmp_path}/in/*")
            )
    assert 0 < sum(counts) < 150
    assert rows(result_df.groupBy("n_readings").count()) == [(1, 399), (2, 1)]


def test_lookup_prunes_buckets_and_refreshes_when_source_changes(spark, tmp_path):
    def create_lookup():
        return BucketedLookup(
            spark.read.parquet(f"{tmp_path}/source"), "id", f"{tmp_path}/copy"
        )

    for start in (0, 1000):
        spark.range(start, start + 1000, numPartitions=4).write.parquet(
            f"{tmp_path}/source", "append"
        )
        bucket_rows = rows(
            create_lookup().rows_for(spark.range(start + 5, start + 6), "id")
        )
        assert (start + 5,) in bucket_rows and len(bucket_rows) < 0.4 * (start + 1000)
    create_lookup()
    assert len(list(tmp_path.glob("copy/commit_no=*"))) == 2
