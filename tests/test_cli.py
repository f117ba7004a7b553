import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from pumpcast.cli import parse_args
from pumpcast.sources.exports import EXPORT_HEADER
from pumpcast.sources.forecasts import read_forecasts
from tests.builders import MIDNIGHT, format_device_time, npy, random_steps
from tests.compare import assert_same_rows, rows
from tests.odd_tables import write_tables


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a function that runs a CLI command, replacing ``@`` with ``tmp_path``, and returns its stdout."""

    def run_command(command_line: str) -> str:
        args = parse_args(
            [arg.replace("@", str(tmp_path)) for arg in command_line.split()]
        )
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def steps(tmp_path):
    """Write three days of synthetic readings for one pump to ``export.txt`` and return their values."""
    values = random_steps(np.random.default_rng(0), 3 * 288)
    lines = [
        "|".join(
            [
                "7",
                format_device_time(MIDNIGHT + timedelta(minutes=5 * i)),
                *map(str, step),
                "QX",
            ]
        )
        for i, step in enumerate(values.tolist())
    ]
    (tmp_path / "export.txt").write_text("\n".join([EXPORT_HEADER, *lines]))
    return values


def test_end_to_end_from_ingestion_to_serving(spark, run, steps, tmp_path):
    assert json.loads(run("ingest @/export.txt @/log"))["n_accepted"] == 864
    report = json.loads(
        run("build-dataset @/export.txt @/data --context-len 18 --horizon 6")
    )
    stats = report["dataset"]
    assert report["example_times"] == [
        f"1/5/2024 12:{minute:02}:00 AM" for minute in range(0, 25, 5)
    ]
    assert (
        stats["n_readings"],
        stats["x_shapes"]["train"],
        stats["y_shapes"]["test"],
    ) == (864, [28, 18, 4], [5, 6])
    assert (
        json.loads(
            run("build-dataset @/log @/again --parquet --context-len 18 --horizon 6")
        )
        == stats
    )
    assert "train" in run("prepare-features @/data/windows @/features --variant pca")

    train_report = json.loads(
        run(
            "train @/data/windows @/runs first --variant rope_iob_pca --compact --max-epochs 2"
        )
    )
    assert train_report["epochs_run"] == 2
    run("fine-tune @/data/windows @/runs/first/model first tuned --updates 1")
    eval_output = run("evaluate @/data/windows @/runs/first/model")
    assert "tuned" in eval_output and str(train_report["mae"])[:8] in eval_output

    (tmp_path / "contexts").mkdir()
    (tmp_path / "contexts/good.npy").write_bytes(npy(steps[:18]))
    (tmp_path / "contexts/long.npy").write_bytes(npy(steps))
    (tmp_path / "contexts/a+b 100%.npy").touch()
    run("predict @/contexts @/runs/first/model tuned @/answers")
    run("watch @/contexts @/runs/first/model tuned @/watched")
    forecasts_df = read_forecasts(spark, f"{tmp_path}/answers")
    outcomes = rows(forecasts_df.selectExpr("error", "array_size(predicted_cgm) as n"))
    assert outcomes == [(None, 6), ("bad_shape", None), ("unreadable", None)]
    assert_same_rows(
        read_forecasts(spark, f"{tmp_path}/watched/forecasts").select(
            forecasts_df.columns
        ),
        forecasts_df,
    )

    upload = {"endpoint": "upload", "upload_bytes": npy(steps[:18])}
    requests = [
        upload | {"request_id": 1},
        upload | {"request_id": 2, "model_id": "first"},
    ]
    write_tables(tmp_path, {"forecast_requests": requests, "context_files": []})
    run("release @/runs/first/model tuned")
    table_args = "@/forecast_requests.parquet @/context_files.parquet"
    run(f"serve {table_args} @/runs/first/model tuned @/served --precision float32")
    served, rejected = (
        read_forecasts(spark, f"{tmp_path}/served").orderBy("request_id").collect()
    )
    assert served.predicted_cgm == pytest.approx(
        forecasts_df.filter("error is null").first().predicted_cgm, abs=1e-2
    )
    assert rejected.error == "unknown_model"


def test_study_runs_only_selected_variants(run, steps):
    output = run(
        "study @/export.txt @/study --variants iob rope --context-lens 12 --compact --max-epochs 1"
    )
    assert "iob" in output and "rope" in output and "baseline" not in output


def test_follow_is_idempotent_and_rejects_mismatched_header(
    spark, run, steps, tmp_path
):
    for _ in range(2):
        run("follow @/*.txt @/followed")
    assert spark.read.parquet(f"{tmp_path}/followed/readings").count() == len(steps)
    (tmp_path / "swapped.txt").write_text(
        EXPORT_HEADER.replace("CGMVal|BasalDelivPrev", "BasalDelivPrev|CGMVal")
    )
    with pytest.raises(StreamingQueryException, match="expected the export header"):
        run("follow @/*.txt @/followed")


def test_runs_query_by_name(run, odd_dir):
    assert "n_patients" in run(f"query {odd_dir} cohort_summary")


def test_command_errors_propagate(run):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("build-dataset @/missing.txt @/data")
