"""Test queries that run a stored model against reference forecasts computed one window at a time."""

from collections import defaultdict

import numpy as np
import pytest

from pumpcast.plans import models, serving, streams
from pumpcast.plans.datasets_sql import BUILD_DATASET
from pumpcast.plans.ingest_sql import EXPORT_ORDERED_READINGS
from pumpcast.sources.tables import StoredTable
from tests import brute_force
from tests.brute_force import (
    expected_responses,
    read_archived_windows,
    forecast,
    read_rows,
    released_models,
)
from tests.compare import assert_matches, run_sql


@pytest.mark.parametrize(
    ("query", "model_id", "split"),
    [
        (models.score_sinusoidal, "baseline_5hr", None),
        (models.score_rotary, "rope_5hr", None),
        (models.score_full_size_model, "baseline_5hr_full", "test"),
    ],
)
def test_archive_scoring_matches_reference(spark, data_dir, query, model_id, split):
    expected = [
        {
            "window_id": window["window_id"],
            "steps_ahead": i + 1,
            "predicted_cgm": value,
            "actual_cgm": window["y"][i],
        }
        for window in read_archived_windows(data_dir, 60, split)
        for i, value in enumerate(
            forecast(released_models(data_dir)[model_id], window["x"])
        )
    ]
    assert_matches(query(spark, data_dir), expected)


def test_stored_model_evaluation_matches_reference(spark, data_dir):
    expected = []
    for model in released_models(data_dir).values():
        windows = read_archived_windows(data_dir, model["context_len"], "test")
        metrics = brute_force.errors(
            [row["y"] for row in windows],
            [forecast(model, row["x"]) for row in windows],
        )
        scaled_loss = metrics["mae"] / model["y_scale"] if windows else None
        expected.append(
            model | metrics | {"n_windows": len(windows), "scaled_loss": scaled_loss}
        )
    assert_matches(models.evaluate_stored_models(spark, data_dir), expected)


def test_inference_timing_covers_every_released_model(spark, data_dir):
    timings = {
        row.model_id: row for row in models.inference_timing(spark, data_dir).collect()
    }
    assert timings.keys() == released_models(data_dir).keys()
    for model_id, model in released_models(data_dir).items():
        row = timings[model_id]
        assert row.n_parameters == sum(
            value.size for value in model.values() if isinstance(value, np.ndarray)
        )
        assert row.n_windows == len(
            read_archived_windows(data_dir, model["context_len"], "test")
        )
        assert row.ms_per_forecast > 0 if row.n_windows else row.ms_per_forecast is None


def test_backtest_matches_reference(spark, data_dir):
    windows_by_patient = defaultdict(list)
    for window in run_sql(BUILD_DATASET, data_dir).to_pylist():
        windows_by_patient[window["ptid"]].append(window)
    model = released_models(data_dir)["rope_iob_pca_5hr"]
    expected = []
    for ptid, windows in windows_by_patient.items():
        targets = [window["y"] for window in windows]
        persistence_mae = brute_force.errors(
            targets, [[window["x"][-1][0]] * 12 for window in windows]
        )["mae"]
        metrics = brute_force.errors(
            targets, [forecast(model, window["x"]) for window in windows]
        )
        expected.append(
            {
                "ptid": ptid,
                "n_windows": len(windows),
                "persistence_mae": persistence_mae,
            }
            | metrics
        )
    assert_matches(models.backtest_device_log(spark, data_dir), expected)


def test_per_reading_warnings_match_reference(
    spark, odd_dir, tmp_path, small_tasks, monkeypatch
):
    monkeypatch.setattr("pumpcast.jobs.alerts.STRETCH_CASES", 50)
    readings_by_patient = defaultdict(list)
    for reading in (
        run_sql(EXPORT_ORDERED_READINGS, odd_dir).sort_by("row_no").to_pylist()
    ):
        readings_by_patient[reading["ptid"]].append(reading)
    cases = []
    for ptid, readings in readings_by_patient.items():
        steps = [
            [reading[name] for name in ("glucose", "basal", "meal", "bolus")]
            for reading in readings
        ]
        for start in range(len(steps) - 71):
            if None not in (glucose := [step[0] for step in steps[start : start + 72]]):
                prediction = forecast(
                    released_models(odd_dir)["iob_5hr"], steps[start : start + 60]
                )
                cases.append(
                    (
                        ptid,
                        readings[start + 59]["ts"],
                        glucose[59],
                        glucose[60:],
                        prediction,
                    )
                )
    # Choose thresholds that about half of the forecasts cross, placed in a gap between forecast values.
    low, high = (
        np.sort([agg_fn(case[-1]) for case in cases])[500:-500] for agg_fn in (min, max)
    )
    low, high = (
        values[np.diff(values).argmax() :][:2].mean().item() for values in (low, high)
    )

    expected_counts, expected_warnings = [], []
    for kind, crosses_threshold in {"low": low.__gt__, "high": high.__lt__}.items():
        for ptid in readings_by_patient:
            eligible = [
                case
                for case in cases
                if case[0] == ptid and not crosses_threshold(case[2])
            ]
            events, warned = (
                np.array(
                    [any(map(crosses_threshold, case[i])) for case in eligible], bool
                )
                for i in (3, 4)
            )
            totals = {
                "n_events": events.sum(),
                "n_warnings": warned.sum(),
                "n_hits": (events & warned).sum(),
            }
            expected_counts.append(
                {"ptid": ptid, "event_kind": kind, "n_cases": len(eligible)} | totals
            )
            expected_warnings += [
                {"ptid": ptid, "ts": eligible[i][1], "event_kind": kind}
                for i in np.flatnonzero(warned)
            ]
    assert_matches(
        models.replay_event_warnings(
            spark, odd_dir, str(tmp_path), "iob_5hr", low, high
        ),
        expected_counts,
    )
    assert_matches(StoredTable(spark, str(tmp_path)).read(), expected_warnings)


def test_context_file_decoding_and_forecasts_match_reference(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "context_files"):
        matrix = brute_force.decode(file["npy_bytes"])
        error = brute_force.context_error(file["npy_bytes"], 60)
        dims = None if matrix is None else matrix.shape
        prediction = (
            None
            if error
            else forecast(released_models(data_dir)["baseline_5hr"], matrix)
        )
        expected.append(
            file
            | {
                "dims": dims,
                "error": error,
                "x": prediction and matrix.tolist(),
                "predicted_cgm": prediction,
            }
        )
    assert_matches(serving.decode_context_files(spark, data_dir), expected)
    assert_matches(serving.predict_context_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "model_id", "endpoints"),
    [
        (serving.serve_path_requests, "baseline_5hr", {"path"}),
        (serving.serve_upload_requests, "baseline_5hr", {"upload"}),
        (serving.serve_requested_model, None, {"path", "upload"}),
        (streams.stream_forecast_requests, "baseline_5hr", {"path", "upload"}),
    ],
)
def test_serving_responses_match_reference(spark, data_dir, query, model_id, endpoints):
    expected = [
        response
        for response in expected_responses(data_dir, model_id)
        if response["endpoint"] in endpoints
    ]
    assert_matches(query(spark, data_dir), expected)


def test_context_folder_stream_matches_reference(spark, data_dir):
    model_id_by_shape = {
        (30, 4): "baseline_2_5hr",
        (60, 4): "baseline_5hr",
        (120, 4): "baseline_10hr",
    }
    expected = []
    for file in read_rows(data_dir, "context_files"):
        matrix = brute_force.decode(file["npy_bytes"])
        model_id = None if matrix is None else model_id_by_shape.get(matrix.shape)
        error = brute_force.context_error(
            file["npy_bytes"], len(matrix) if model_id else 60
        )
        prediction = (
            None if error else forecast(released_models(data_dir)[model_id], matrix)
        )
        expected.append(
            file | {"model_id": model_id, "error": error, "predicted_cgm": prediction}
        )
    assert_matches(streams.stream_context_folder(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "model_id"),
    [
        (serving.forecast_latest_context, "baseline_5hr"),
        (streams.stream_live_forecasts, "iob_5hr"),
    ],
)
def test_forecasts_from_latest_readings_match_reference(
    spark, data_dir, query, model_id
):
    readings_by_patient = defaultdict(list)
    for reading in (
        run_sql(EXPORT_ORDERED_READINGS, data_dir).sort_by("row_no").to_pylist()
    ):
        readings_by_patient[reading["ptid"]].append(reading)
    expected = []
    for ptid, readings in readings_by_patient.items():
        x = [
            [reading[name] for name in ("glucose", "basal", "meal", "bolus")]
            for reading in readings[-60:]
        ]
        error = (
            "too_short"
            if len(x) < 60
            else "missing_glucose" if any(step[0] is None for step in x) else None
        )
        prediction = None if error else forecast(released_models(data_dir)[model_id], x)
        expected.append(
            {
                "ptid": ptid,
                "last_ts": readings[-1]["ts"],
                "error": error,
                "predicted_cgm": prediction,
            }
        )
    assert_matches(query(spark, data_dir), expected)
