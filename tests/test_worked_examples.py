"""Tests that check reports against hand-computed results on small tables."""

import math
from datetime import date, timedelta

import pytest

from pumpcast.plans import cohort, datasets, evaluation, history, ingest
from pumpcast.sources.exports import EXPORT_HEADER
from pumpcast.sources.reports import read_report
from tests.builders import MIDNIGHT, log_rows, window_rows
from tests.compare import rows
from tests.odd_tables import write_tables

ACTUAL = [100.0, 200.0, 50.0, 150.0] * 3
DAY, NEXT_DAY = date(2024, 1, 5), date(2024, 1, 6)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the example tables and return their directory.

    Three runs forecast window 1: baseline and pca have errors of -10, 20, -5 and 0, and iob is exact.
    In a second sweep, rope overpredicts window 2 by 10 at every step. Patient 1 has a regular day of 84 readings
    with two doses. Patient 2 has a day with a duplicate timestamp, a one-hour gap and a missing glucose value.
    """
    overrides = {"y": ACTUAL, "x": [[100.0, 0, 0, 0]] * 30, "ptid": 9}
    windows = [row | overrides for row in window_rows({"train": 2, "val": 1})]
    windows[2]["last_ts"] += timedelta(days=1)
    runs = [
        (1, 1, "baseline"),
        (2, 1, "iob"),
        (3, 1, "pca"),
        (4, 2, "rope"),
        (5, 2, "iob"),
    ]
    predicted = [110.0, 180.0, 55.0, 150.0] * 3
    forecasts = [
        (1, 1, [0.0] * 12),
        (1, 1, predicted),
        (1, 1, predicted[1:]),
        (2, 1, ACTUAL),
        (3, 1, predicted),
    ]
    forecasts += [
        (99, 1, predicted),
        (1, 99, predicted),
        (4, 2, [value + 10 for value in ACTUAL]),
    ]
    forecasts = [(forecast_id, *row) for forecast_id, row in enumerate(forecasts)]
    epochs = [
        (1, 1, 1.0, 2.0, 3.0),
        (2, 1, 0.5, 1.0, 3.0),
        (5, 1, 1.5, 3.0, 5.0),
        (5, 2, 1.0, math.nan, 4.0),
    ]
    batches = [("train", 0, 64, 1.0), ("train", 1, 16, 2.0), ("train", 1, 16, 2.0)]

    regular = log_rows([100.0, 140.0] * 42, ptid=1, basaldelivprev=0.5)
    regular[29]["mealbolus"], regular[35]["bolusdelivprev"] = 4.0, -1.0
    irregular = log_rows(
        [90.0] * 86, ptid=2, start=MIDNIGHT + timedelta(days=1), first_recid=100
    )
    irregular = [
        irregular[0],
        *irregular[:10],
        *irregular[22:-1],
        irregular[-1] | {"cgmval": None},
        *irregular[-1:] * 9,
    ]
    irregular = [row | {"recid": 100 + n} for n, row in enumerate(irregular)]
    lines = [EXPORT_HEADER, "7|x|120|0.5", "7|x|HIGH|1", "", "8||99"]

    def to_records(columns, tuples, **common_fields):
        return [dict(zip(columns.split(), values)) | common_fields for values in tuples]

    return write_tables(
        tmp_path_factory.mktemp("worked"),
        {
            "window_archive": windows,
            "training_runs": to_records(
                "run_id sweep_id variant_name", runs, context_len=30
            ),
            "forecast_log": to_records(
                "forecast_id run_id window_id predicted_cgm",
                forecasts,
                scored_at=MIDNIGHT,
            ),
            "epoch_log": to_records(
                "run_id epoch_no train_mae val_mae epoch_seconds", epochs * 2
            ),
            "batch_losses": to_records(
                "phase batch_no batch_size loss", batches, run_id=1, epoch_no=1
            ),
            "device_log": regular + irregular,
            "export_lines": to_records(
                "line_no line_text", enumerate(lines, 1), file_id=1
            ),
        },
    )


OFF = (8.75, math.sqrt(131.25), 7.5)
EXACT = (0, 0, 0)
HIGH = (10, 10, 125 / 12)
EXAMPLES = [
    (
        evaluation.forecast_metrics,
        "true",
        "run_id n_windows mae rmse ape",
        [
            (1, 1, *OFF),
            (2, 1, *EXACT),
            (3, 1, *OFF),
            (4, 1, *HIGH),
            (5, 0, None, None, None),
        ],
    ),
    (
        evaluation.errors_by_horizon,
        "variant_name = 'baseline' and minutes_ahead < 20",
        "minutes_ahead mae persistence_mae",
        [(5, 10, 0), (10, 20, 100), (15, 5, 50)],
    ),
    (
        evaluation.errors_by_patient,
        "variant_name = 'pca'",
        "ptid n_archive_windows n_forecasts mae rmse ape",
        [(9, 3, 1, *OFF)],
    ),
    (
        evaluation.errors_by_glucose_range,
        "variant_name = 'baseline'",
        "glucose_range n_steps mae bias",
        [("high", 3, 20, 20), ("in_range", 6, 5, -5), ("low", 3, 5, -5)],
    ),
    (
        evaluation.compare_with_baseline,
        "true",
        "variant_name n_pairs n_better n_worse variant_mae baseline_mae",
        [("iob", 1, 1, 0, 0, 8.75), ("pca", 1, 0, 0, 8.75, 8.75)],
    ),
    (
        evaluation.rank_variants,
        "metric = 'mae'",
        "place variant_name",
        [(1, "iob"), (2, "baseline"), (2, "pca"), (4, "rope")],
    ),
    (
        evaluation.rank_variants,
        "metric = 'epoch_seconds'",
        "place variant_name metric_value",
        [(1, "baseline", 3), (2, "iob", 4)],
    ),
    (
        evaluation.worst_forecasts,
        "mae > 0",
        "variant_name place forecast_id window_id mae",
        [("baseline", 1, 1, 1, 8.75), ("pca", 1, 4, 1, 8.75), ("rope", 1, 7, 2, 10)],
    ),
    (
        history.epoch_losses,
        "true",
        "n_train n_val train_mae val_mae",
        [(80, 0, 1.2, None)],
    ),
    (
        history.loss_curves,
        "variant_name = 'iob'",
        "epoch_no n_runs mean_train_mae mean_val_mae min_val_mae max_val_mae",
        [(1, 2, 1, 2, 1, 3)],
    ),
    (
        datasets.window_time_gaps,
        "true",
        "ptid span_seconds min_gap_seconds max_gap_seconds n_same_time",
        [(1, 21300, 300, 300, 0), (2, 24600, 0, 3900, 1)],
    ),
    (
        datasets.window_yield,
        "context_len = 30",
        "ptid n_readings n_windows n_voided n_leftover window_share",
        [(1, 84, 2, 0, 0, 2 / 3), (2, 84, 1, 1, 0, 1 / 3)],
    ),
    # At the second window's forecast time, the doses are 42 and 36 readings old: 4 * 6/48 - 12/48.
    (
        cohort.iob_carryover,
        "ptid = 1",
        "window_no iob_in_window iob_with_history",
        [(0, 4, 4), (1, 0, 0.25)],
    ),
    (
        cohort.daily_dose_summary,
        "true",
        "log_date n_readings mean_glucose basal_units bolus_units n_meal n_bolus",
        [(DAY, 84, 120, 42, -1, 1, 0), (NEXT_DAY, 84, 90, 0, 0, 0, 0)],
    ),
    (
        ingest.infer_export_types,
        "n_empty < 3",
        "column_name n_empty n_integer n_decimal n_text inferred_type",
        [
            ("BasalDelivPrev", 1, 1, 1, 0, "double"),
            ("CGMVal", 0, 2, 0, 1, "string"),
            ("DeviceDtTm", 1, 0, 0, 2, "string"),
            ("PtID", 0, 3, 0, 0, "integer"),
        ],
    ),
]


@pytest.mark.parametrize(
    ("query", "condition", "columns", "expected"),
    EXAMPLES,
    ids=[e[0].__name__ for e in EXAMPLES],
)
def test_query_returns_expected_rows(
    spark, tables, query, condition, columns, expected
):
    actual = rows(query(spark, tables).filter(condition), *columns.split())
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (evaluation.align_forecasts, [(8, 1, 1, 1)]),
        (datasets.single_day_windows, [(3, 1)]),
        (
            datasets.store_and_load_split,
            [(30, "train", 2, 30, 4, 12), (30, "val", 1, 30, 4, 12)],
        ),
    ],
)
def test_query_writes_expected_report(spark, tables, tmp_path, query, expected):
    query(spark, tables, str(tmp_path))
    assert rows(read_report(spark, str(tmp_path))) == expected
