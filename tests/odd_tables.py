"""Small versions of every standard table, populated with edge cases. All data is synthetic, including corrupted text."""

from __future__ import annotations

import itertools
import math
import pickle
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from pumpcast.model.settings import VARIANTS
from pumpcast.sources.catalog import SCHEMAS, table_path
from pumpcast.sources.exports import EXPORT_HEADER
from pumpcast.sources.literals import create_arrow_table
from tests.builders import (
    MIDNIGHT,
    log_rows,
    npy,
    random_model,
    random_steps,
    tensor_rows,
    window_rows,
)

INVALID_TIMESTAMPS = [
    None,
    "",
    "1/6/2024",
    "2024-01-05 15:05:00",
    "1/5/2024 3:05:00 pm",
    " 1/5/2024 3:05:00 PM",
    "1/5/2024 3:05 PM",
    "1/5/2024 3:05:00 PM",
    "1/5/２０２４ 3:05:00 PM",
    "001/5/2024 3:05:00 PM",
    "1/5/+2024 3:05:00 PM",
    "2/29/2023 1:00:00 AM",
    "13/1/2024 1:00:00 AM",
    "0/1/2024 1:00:00 AM",
    "1/5/2024 0:30:00 AM",
    "1/5/2024 13:00:00 PM",
    "1/5/2024 1:60:00 PM",
    "1/5/2024 11:59:60 PM",
    "1/5/0000 1:00:00 AM",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = np.random.default_rng(11)
    log = _device_log(rng)
    archive = _window_archive()
    files = _context_files(rng)
    runs = _training_runs()
    tables = {
        "device_log": log
        + [log[0] | {"recid": -1, "devicedttm": "1/5/2024 3:05:00 PM\n"}],
        "export_lines": _export_lines(log),
        "window_archive": archive,
        "context_files": files,
        "forecast_requests": _forecast_requests(files),
        "training_runs": runs,
        "epoch_log": _epoch_log(rng),
        "batch_losses": _batch_losses(rng),
        "forecast_log": _forecast_log(rng, runs, archive),
        **_models(),
    }
    return write_tables(
        data_dir,
        {
            name: [rows[i] for i in rng.permutation(len(rows))]
            for name, rows in tables.items()
        },
    )


def _device_log(rng) -> list[dict]:
    pump_logs = [
        log_rows([0] * 420, 1, datetime(2024, 3, 9, 18)),
        log_rows([0] * 150, None, datetime(2023, 11, 5)),
        log_rows([0] * 24, None, datetime(2023, 11, 5, 1)),
        log_rows([0] * 14, 2, datetime(2023, 12, 28), minutes=700),
        log_rows([0] * 84, 2, datetime(2024, 1, 5)),
        log_rows([0] * 90, 2, datetime(2024, 1, 6), minutes=13),
        log_rows([0] * 45, 2, datetime(2024, 1, 8)),
        log_rows([0] * 59, 3, datetime(2015, 1, 1)),
        *(log_rows([0] * 140, 999, MIDNIGHT) for _ in range(5)),
    ]
    rows = []
    for pump_log in pump_logs:
        for row, (glucose, basal, meal, bolus) in zip(
            pump_log, random_steps(rng, len(pump_log)).tolist()
        ):
            doses = {
                "basaldelivprev": basal or None,
                "mealbolus": meal or None,
                "bolusdelivprev": bolus - 0.05,
            }
            received_at = datetime(2024, 4, 1) - timedelta(
                seconds=int(rng.random() < 0.9)
            )
            rows.append(row | doses | {"cgmval": glucose, "received_at": received_at})
    for i in (100, 415):
        rows[i]["cgmval"] = None
    rows += log_rows([None] * 3, 4, received_at=datetime(2024, 3, 1))
    rows += [
        rows[0] | {"ptid": ptid, "devicedttm": text}
        for text in INVALID_TIMESTAMPS
        for ptid in (1, 5)
    ]
    rows = [
        row | {"recid": int(recid)}
        for row, recid in zip(rows, rng.permutation(len(rows)))
    ]
    return rows + rows[:400:50] + [rows[1000]] * 150


def _export_lines(log: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        return (
            ""
            if value is None
            else (
                f"{value:.3f}".removesuffix(".000")
                if isinstance(value, float)
                else str(value)
            )
        )

    columns = [
        "ptid",
        "devicedttm",
        "cgmval",
        "basaldelivprev",
        "mealbolus",
        "bolusdelivprev",
    ]
    lines = [
        "|".join(format_field(row.get(name)) for name in columns) + "|QX-1"
        for row in log
    ]
    line_prefix = "8|1/5/2024 3:05:00 PM|"
    numeric_cases = [
        "HIGH",
        "n/a",
        "0,08",
        "1e3",
        "NaN",
        " 12",
        "12.",
        ".5",
        "+1",
        "-7",
        "１２",
        '"12"',
    ]
    edge_case_lines = [
        "",
        " ",
        "|",
        "8",
        "P8|x",
        "-8|x",
        "9" * 18,
        "9" * 19,
        EXPORT_HEADER,
        EXPORT_HEADER + "|",
    ]
    edge_case_lines.append(lines[0] + "|" + lines[1])
    files = [
        lines[::2] + edge_case_lines,
        lines[1::2] + [line_prefix + value for value in numeric_cases],
        [],
        ["7||120"],
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file in enumerate(files)
        for line_no, text in enumerate([EXPORT_HEADER, *file], 1)
    ]


def _window_archive() -> list[dict]:
    """Build archive rows where five-hour windows have a constant basal rate and ten-hour windows have no train split."""
    short = window_rows({"train": 70, "val": 6, "test": 5}, 30)
    medium = window_rows({"train": 9, "val": 3, "test": 3}, 60, first_id=100, seed=1)
    for row in medium:
        row["x"] = [[glucose, 0.1, *boluses] for glucose, _, *boluses in row["x"]]
    short[0]["last_ts"] = MIDNIGHT + timedelta(days=1)
    return [
        *short,
        short[1] | {"window_id": -5},
        *medium,
        *window_rows({"val": 2}, 120, first_id=200, seed=2),
    ]


def _context_files(rng) -> list[dict]:
    matrix = random_steps(rng, 60)
    contents = {
        "one_sequence.npy": npy(random_steps(rng, 60)),
        "plain.npy": npy(matrix),
        "Night Shift/café.npy": npy(np.asfortranarray(matrix.astype(">f8")), (2, 0)),
        "half.npy": npy(matrix.astype("<f2"), (3, 0)),
        "whole_numbers.npy": npy(matrix.astype(">u2")),
        "short.npy": npy(matrix[:30]),
        "long.npy": npy(random_steps(rng, 120)),
        "off_by_one.npy": npy(matrix[:59]),
        "sideways.npy": npy(matrix.T),
        "wide.npy": npy(np.zeros((60, 5))),
        "flat.npy": npy(matrix.ravel()),
        "deep.npy": npy(matrix[None]),
        "scalar.npy": npy(np.float64(3)),
        "no_steps.npy": npy(matrix[:0]),
        "nan.npy": npy(np.where(matrix == matrix[7, 0], np.nan, matrix)),
        "infinite.npy": npy(np.where(matrix == matrix[7, 0], -np.inf, matrix)[:30]),
        "text.npy": npy(matrix.astype("U3")),
        "flags.npy": npy(matrix > 1),
        "objects.npy": npy(matrix.astype(object)),
        "pickle.npy": pickle.dumps(matrix),
        "cut.npy": npy(matrix)[:-1],
        "cut_header.npy": npy(matrix)[:20],
        "empty.npy": b"",
    }
    first_modified_at = datetime(2015, 1, 1)
    return [
        {
            "file_path": path,
            "npy_bytes": content,
            "modified_at": first_modified_at + timedelta(days=150 * i),
        }
        for i, (path, content) in enumerate(contents.items())
    ]


def _forecast_requests(files: list[dict]) -> list[dict]:
    paths = [file["file_path"] for file in files] + [
        None,
        "",
        " ",
        "PLAIN.npy",
        "plain.npy ",
        "Night Shift/café.npy",
    ]
    uploads = [file["npy_bytes"] for file in files] + [None]
    payloads = [
        {"endpoint": "path", "file_path": path, "upload_bytes": b"ignored"}
        for path in paths
    ]
    payloads += [
        {"endpoint": "upload", "file_path": "plain.npy", "upload_bytes": content}
        for content in uploads
    ]
    model_ids = [
        None,
        "rope_iob_pca_5hr",
        "baseline_2_5hr",
        "BASELINE_5HR",
        "draft_nan",
        "",
    ]
    rows = [
        payload
        | {
            "request_id": i,
            "model_id": model_id,
            "received_at": MIDNIGHT + timedelta(hours=i),
        }
        for i, (model_id, payload) in enumerate(itertools.product(model_ids, payloads))
    ]
    return rows + rows[::7]


def _models() -> dict[str, list[dict]]:
    released = [
        random_model("baseline_2_5hr", "baseline", 30, (9, 3, 1, 5), seed=1),
        random_model("baseline_5hr", "baseline", 60, (4, 2, 2, 3), seed=2),
        random_model("baseline_5hr_full", "baseline", 60, (12, 4, 3, 20), seed=3),
        random_model("baseline_10hr", "baseline", 120, seed=4),
        random_model("iob_5hr", "iob", 60, seed=5),
        random_model("pca_2_5hr", "pca", 30, seed=6),
        random_model("rope_5hr", "rope", 60, (10, 2, 2, 7), seed=7),
        random_model("rope_iob_pca_5hr", "rope_iob_pca", 60, seed=8),
    ]
    model_rows = [model.spec.to_row() | {"is_released": True} for model in released]
    weight_rows = [row for model in released for row in tensor_rows(model)]
    first, *rest = tensor_rows(released[1])
    extra_tensor_names = [
        "layers.2.ff1.bias",
        "layers.01.ff1.bias",
        "ff1.bias",
        "layers.0.head.bias",
        "HEAD.bias",
    ]
    drafts = {
        "draft_nan": [first | {"cells": [math.nan, *first["cells"][1:]]}, *rest],
        "draft_null": [first | {"cells": [None, *first["cells"][1:]]}, *rest],
        "draft_missing": rest,
        "draft_surplus": [
            first,
            *rest,
            *(first | {"tensor_name": name} for name in extra_tensor_names),
        ],
        "draft_misshaped": [first | {"dims": [16]}, rest[0] | {"cells": []}, *rest[1:]],
        "draft_heads": [first, *rest],
        "draft_bare": [],
    }
    for model_id, tensors in drafts.items():
        n_heads = 3 if model_id == "draft_heads" else 2
        model_rows.append(
            model_rows[1]
            | {"model_id": model_id, "is_released": False, "n_heads": n_heads}
        )
        weight_rows += [tensor | {"model_id": model_id} for tensor in tensors]
    return {
        "stored_models": model_rows,
        "model_weights": [*weight_rows, first | {"model_id": "unlisted"}],
    }


def _training_runs() -> list[dict]:
    """Build training runs for two sweeps. The second sweep has no baseline run."""
    run_configs = [(1, name, 30) for name in VARIANTS] + [
        (1, "baseline", 60),
        (1, "iob", 60),
    ]
    run_configs += [(2, "rope", 30), (2, "pca", 120)]
    return [
        {
            "run_id": run_id,
            "sweep_id": sweep,
            "variant_name": name,
            "context_len": length,
            "started_at": MIDNIGHT,
        }
        for run_id, (sweep, name, length) in enumerate(run_configs, 1)
    ]


def _epoch_log(rng) -> list[dict]:
    loss_curves = {
        1: [1, 0.8, 0.7, 0.7, 0.75, 0.72, 0.71, 0.9, 0.8, 0.7, 0.1],
        2: [None, math.nan, math.inf, -math.inf] * 6,
        3: [1 - 0.00003 * i for i in range(30)],
        4: [0.5],
        9: (1 + rng.normal(-0.01, 0.02, 60).cumsum()).round(2).tolist(),
        77: [math.nan, 0.9, None, 0.8],
    }
    rows = [
        {
            "run_id": run_id,
            "epoch_no": 1 + i * (7000 if run_id in (3, 9) else 1),
            "logged_at": MIDNIGHT,
        }
        | {"train_mae": None if i == 3 else 0.6, "val_mae": loss}
        | {"epoch_seconds": None if run_id == 4 or i == 1 else 2.5}
        for run_id, curve in loss_curves.items()
        for i, loss in enumerate(curve)
    ]
    return rows + rows[::4]


def _batch_losses(rng) -> list[dict]:
    keys = itertools.product([4, 5], [1, 2, 3], ["train", "val"], [0, 1, 2])
    rows = [
        {"run_id": run_id, "epoch_no": epoch_no, "phase": phase, "batch_no": batch_no}
        | {
            "batch_size": 64 if batch_no < 2 else 5,
            "loss": math.nan if i == 26 else rng.random(),
        }
        for i, (run_id, epoch_no, phase, batch_no) in enumerate(keys)
        if (epoch_no, phase) != (3, "val")
    ]
    return rows + rows[::5]


def _forecast_log(rng, runs: list[dict], archive: list[dict]) -> list[dict]:
    rows = []
    for run in [*runs[:-1], {"run_id": 77, "context_len": 30}]:
        for window in [
            window for window in archive if window["context_len"] == run["context_len"]
        ][:13]:
            noise = 5 if window["window_id"] == 2 else rng.normal(0, 20, 12)
            prediction = (np.array(window["y"]) + noise).tolist()
            rows.append(
                {
                    "run_id": run["run_id"],
                    "window_id": window["window_id"],
                    "predicted_cgm": prediction,
                }
            )
    invalid_predictions = [None, [], [100.0] * 11, [100.0] * 13]
    invalid_predictions += [
        [value] + [100.0] * 11 for value in (None, math.nan, -math.inf)
    ]
    rows += [
        rows[i] | {"predicted_cgm": prediction}
        for i, prediction in enumerate(invalid_predictions)
    ]
    rows += [row | {"predicted_cgm": [120.5] * 12} for row in rows[:90:4]] + [
        rows[0] | {"window_id": 9999}
    ]
    timestamps = [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    rows = [
        row | {"forecast_id": i, "scored_at": timestamps[rng.integers(3)]}
        for i, row in enumerate(rows)
    ]
    return rows + rows[::9]
