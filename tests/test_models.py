import json
import pickle
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pumpcast.operators.scoring import Scorer, predict, score_windows
from pumpcast.operators.serving import score_requests, resolve_requests
from pumpcast.plans import serving
from pumpcast.sources.contexts import read_contexts
from pumpcast.sources.literals import create_dataframe
from pumpcast.sources.models import ModelStore, load_model, save_model
from tests import brute_force
from tests.builders import npy, random_model, random_steps, table
from tests.compare import assert_matches, rows

CONTEXT = random_steps(np.random.default_rng(0), 30)


def test_saving_existing_model_id_overwrites_only_that_model(spark, tmp_path):
    unchanged = random_model("kept", "rope_iob_pca")
    replacement = random_model("a/b c", sizes=(4, 1, 1, 2), seed=2)
    for model in (random_model("a/b c"), unchanged, replacement):
        save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path), "kept").spec == unchanged.spec
    for file in tmp_path.glob("*/model_id=kept/*.parquet"):
        file.write_bytes(b"spoilt on purpose")
    loaded = load_model(spark, str(tmp_path), "a/b c")
    assert loaded.spec == replacement.spec
    np.testing.assert_array_equal(loaded.weights, replacement.weights)


@pytest.mark.parametrize(
    "fault", ["nan", "null", "missing", "surplus", "misshaped", "heads", "bare"]
)
def test_loading_invalid_model_raises(spark, odd_dir, fault):
    with pytest.raises(ValueError, match="damaged tensors|do not divide"):
        ModelStore.from_tables(spark, odd_dir).load(f"draft_{fault}")


def test_unknown_model_error_includes_model_id(spark, odd_dir):
    with pytest.raises(LookupError, match="draft_nan"):
        ModelStore.from_tables(spark, odd_dir).released().load("draft_nan")


def test_models_exceeding_broadcast_limit_are_served_in_groups(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("pumpcast.sources.models.MAX_GROUP_PARAMETERS", 4000)
    assert (
        len(list(ModelStore.from_tables(spark, odd_dir).released().load_groups())) > 2
    )
    assert_matches(
        serving.serve_requested_model(spark, odd_dir),
        brute_force.expected_responses(odd_dir),
    )


def test_predict_rejects_invalid_contexts(spark):
    valid = CONTEXT.tolist()
    cases = [
        (valid, None),
        (None, "bad_shape"),
        ([], "bad_shape"),
        (valid[1:], "bad_shape"),
        ([None, *valid[1:]], "bad_shape"),
        ([[1.0] * 3, [1.0] * 5, *valid[2:]], "bad_shape"),
        ([[None] * 4, *valid[1:]], "not_finite"),
        ([[np.inf] * 4, *valid[1:]], "not_finite"),
    ]
    df = create_dataframe(
        spark,
        ({"n": n, "x": x} for n, (x, _) in enumerate(cases)),
        "n int, x array<array<double>>",
    )
    results = predict(df, random_model()).orderBy("n").collect()
    assert [row.error for row in results] == [error for _, error in cases]
    assert all((row.predicted_cgm is None) == bool(row.error) for row in results)
    with pytest.raises(PythonException, match="shape"):
        score_windows(df, random_model()).collect()


def test_float32_forecast_is_close_to_float64(spark):
    model = random_model(variant_name="rope_iob_pca")
    context = {"model_id": "made_up", "x": CONTEXT.tolist()}
    df = create_dataframe(spark, [context], "model_id string, x array<array<double>>")
    float32_row, float64_row = (
        Scorer(spark, [[model]], dtype).score(df).first()
        for dtype in ("float32", "float64")
    )
    assert float32_row.predicted_cgm == pytest.approx(
        float64_row.predicted_cgm, abs=1e-3
    )


def test_read_contexts_decodes_files_without_unpickling(spark, tmp_path):
    class MaliciousPayload:
        """Simulated malicious upload that creates a file if unpickled."""

        def __reduce__(self):
            return Path.touch, (tmp_path / "executed",)

    (tmp_path / "ward b").mkdir()
    contents = {
        "ward b/good.npy": npy(CONTEXT),
        "objects.npy": npy(np.array([MaliciousPayload()])),
        "pickle.npy": pickle.dumps(MaliciousPayload()),
        "boastful.npy": npy(np.zeros(1)).replace(
            b"(1,), }             ", b"(99999999999999,), }"
        ),
        "ward b/100% empty.npy": b"",
        "readme.txt": b"not a context",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    context_rows = read_contexts(spark, str(tmp_path)).collect()
    decoded = {row.file_path.split("/")[-1]: (row.error, row.x) for row in context_rows}
    assert len(context_rows) == len(decoded)
    rejected = dict.fromkeys(
        ["objects.npy", "pickle.npy", "boastful.npy", "100% empty.npy"],
        ("unreadable", None),
    )
    assert decoded == rejected | {"good.npy": (None, CONTEXT.tolist())}
    assert not (tmp_path / "executed").exists()


def test_requests_for_same_file_do_not_skew_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    requests_df = table(
        spark,
        "forecast_requests",
        [{"request_id": n, "endpoint": "path"} for n in range(1000)],
    )
    requests_df = resolve_requests(requests_df, default_model="made_up")
    scorer = Scorer(spark, [[random_model()]])
    files_df = table(
        spark,
        "context_files",
        [{"file_path": "one_sequence.npy", "npy_bytes": npy(CONTEXT)}],
    )
    responses_df = score_requests(requests_df, files_df, scorer).filter("error is null")
    partition_sizes = [
        n for _, n in responses_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 400
    assert rows(
        score_requests(requests_df, files_df.limit(0), scorer).groupBy("error").count()
    ) == [("not_found", 1000)]


def test_responses_are_written_as_json_with_rejection_reasons(spark, odd_dir, tmp_path):
    n_requests = serving.serve_path_requests(spark, odd_dir, str(tmp_path)).count()

    def read_responses(outcome):
        files = tmp_path.glob(f"*/outcome={outcome}/*.json")
        return [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]

    served = read_responses("answered")
    rejected = read_responses("refused")
    assert served and all(
        len(response["predicted_cgm"]) == 12 and "error" not in response
        for response in served
    )
    assert {response["error"] for response in rejected} == {
        "not_found",
        "unreadable",
        "bad_shape",
        "not_finite",
    }
    assert len(served) + len(rejected) == n_requests
