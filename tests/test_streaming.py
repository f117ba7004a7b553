"""Recovery tests that stop each streaming job, replay its last micro-batch and resume it on new input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pumpcast.domain import WindowShape
from pumpcast.operators.scoring import Scorer
from pumpcast.operators.serving import forecast_by_length
from pumpcast.plans import serving, streams, streams_sql
from pumpcast.sources.catalog import SCHEMAS, read_table, table_path
from pumpcast.sources.exports import EXPORT_HEADER, stream_export_lines
from pumpcast.sources.files import file_stream
from pumpcast.sources.models import ModelStore
from pumpcast.sources.tables import StoredTable
from pumpcast.streaming.monitoring import ErrorMonitor
from pumpcast.streaming.patients import CurrentInsulin, LiveForecasts
from pumpcast.streaming.readings import CleanReadings, LiveWindows
from pumpcast.streaming.serving import FolderForecasts, RequestForecasts
from tests.builders import log_rows, random_model
from tests.compare import assert_same_rows, rows, run_sql
from tests.odd_tables import write_tables


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job on half of a table, delete its last commit to simulate a crash, and restart it on both halves."""
    monkeypatch.setattr("pumpcast.streaming.patients.COMPACT_AFTER", 1)
    monkeypatch.setattr("pumpcast.streaming.readings.COMPACT_AFTER", 1)

    def run_with_restart(table_name, job_class, *job_args):
        source = pq.read_table(table_path(odd_dir, table_name))
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_no, batch in enumerate(
            [source[: len(source) // 2], source[len(source) // 2 :]]
        ):
            for commit in Path(tmp_path, "output/checkpoint/commits").glob("*"):
                commit.unlink()
            pq.write_table(batch, landing_dir / f"{batch_no}.parquet")
            stream = (
                file_stream(spark, 1)
                .schema(SCHEMAS[table_name])
                .parquet(str(landing_dir))
            )
            result = job_class(spark, f"{tmp_path}/output", *job_args).catch_up(stream)
        return result

    return run_with_restart


@pytest.fixture
def models(spark, odd_dir):
    return ModelStore.from_tables(spark, odd_dir).released()


def test_clean_readings(interrupted, odd_dir):
    assert_same_rows(
        interrupted("export_lines", CleanReadings),
        run_sql(streams_sql.STREAM_CLEAN_READINGS, odd_dir),
    )


def test_live_windows(spark, interrupted, odd_dir, tmp_path):
    result = interrupted("device_log", LiveWindows, WindowShape(30))
    assert_same_rows(result, run_sql(streams_sql.STREAM_WINDOWS, odd_dir))
    assert len(StoredTable(spark, f"{tmp_path}/output/readings").folders()) == 1


def test_current_insulin(interrupted, odd_dir):
    assert_same_rows(
        interrupted("device_log", CurrentInsulin),
        run_sql(streams_sql.STREAM_CURRENT_IOB, odd_dir),
    )


def test_live_forecasts(spark, interrupted, odd_dir, models):
    result = interrupted("device_log", LiveForecasts, models.load("iob_5hr"))
    assert_same_rows(
        result, serving.forecast_latest_context(spark, odd_dir, model_id="iob_5hr")
    )


def test_request_forecasts(spark, interrupted, odd_dir, models):
    files_df = read_table(spark, odd_dir, "context_files")
    scorer = Scorer(spark, models.load_groups())
    batch_df = serving.serve_requested_model(spark, odd_dir)
    assert_same_rows(
        interrupted("forecast_requests", RequestForecasts, files_df, scorer).select(
            batch_df.columns
        ),
        batch_df,
    )


def test_folder_forecasts(spark, interrupted, odd_dir, models):
    scorer = Scorer(spark, models.load_groups(streams.BASELINE_MODELS))
    batch_df = forecast_by_length(read_table(spark, odd_dir, "context_files"), scorer)
    assert_same_rows(interrupted("context_files", FolderForecasts, scorer), batch_df)


def test_error_monitor(spark, interrupted, odd_dir):
    static_dfs = read_table(spark, odd_dir, "window_archive"), read_table(
        spark, odd_dir, "training_runs"
    )
    result = interrupted("forecast_log", ErrorMonitor, *static_dfs)
    assert_same_rows(result, run_sql(streams_sql.STREAM_ERROR_MONITOR, odd_dir))


def test_quarantined_lines_include_rejection_reason(spark, tmp_path):
    # Synthetic export with deliberately malformed lines.
    malformed = {
        "7|1/5/2020|120": "bad_devicedttm",
        "7|1/5/2020 1:00:00 PM|LOW": "bad_cgmval",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/export.txt").write_text(
        "\n".join([EXPORT_HEADER, "7|1/5/2020 1:00:00 PM|120", *malformed])
    )
    job = CleanReadings(spark, f"{tmp_path}/output")
    assert rows(
        job.catch_up(stream_export_lines(spark, f"{tmp_path}/in")), "glucose", "meal"
    ) == [(120, 0)]
    assert dict(rows(job.quarantine())) == malformed


def test_only_changed_contexts_are_rescored(spark, tmp_path):
    patient_1 = log_rows([100.0] * 32, ptid=1)
    patient_2 = log_rows([100.0] * 32, ptid=2, first_recid=50)
    batches = [
        patient_1[1:] + patient_2[:-1],
        [patient_1[0], patient_2[-1] | {"cgmval": None}],
    ]
    job = LiveForecasts(spark, f"{tmp_path}/output", random_model())
    for batch_no, batch in enumerate(batches):
        (tmp_path / f"in/{batch_no}").mkdir(parents=True)
        write_tables(tmp_path / f"in/{batch_no}", {"device_log": batch})
        result = job.catch_up(
            file_stream(spark, 1)
            .schema(SCHEMAS["device_log"])
            .parquet(f"{tmp_path}/in/*")
        )
    outcomes = rows(result.select("ptid", "error", F.isnull("predicted_cgm")))
    assert outcomes == [(1, None, False), (2, "missing_glucose", True)]
    assert rows(
        StoredTable(spark, f"{tmp_path}/output/patients").read_load("1"), "ptid"
    ) == [(2,)]


def test_multi_file_table_is_replayed_in_place(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "device_log").repartition(6).write.parquet(
        table_path(str(tmp_path), "device_log")
    )
    for _ in range(2):
        result = streams.stream_current_iob(spark, str(tmp_path), f"{tmp_path}/output")
    assert_same_rows(result, run_sql(streams_sql.STREAM_CURRENT_IOB, odd_dir))
    assert len(list(tmp_path.glob("output/checkpoint/commits/[0-9]"))) == 3
    assert not list(tmp_path.glob("output/landing/**/*.parquet"))
