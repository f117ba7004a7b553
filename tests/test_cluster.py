import os
import subprocess
import sys
import threading
from pathlib import Path

import numpy as np
import pytest

from pumpcast.cluster import writing_behind
from pumpcast.sources.models import load_model

CLUSTER_TRAINING_SCRIPT = """
import sys
from dataclasses import replace

from pumpcast.jobs.training import train_model
from pumpcast.model.settings import COMPACT, VARIANTS
from pumpcast.session import build_session
from pumpcast.sources.catalog import read_table
from pumpcast.sources.runs import RunFolder

cores, data_dir, runs = sys.argv[1:]
with build_session(f"local[{cores}]", {"spark.sql.shuffle.partitions": cores}) as spark:
    windows = read_table(spark, data_dir, "window_archive").where("context_len = 60").repartition(int(cores))
    train_model(windows, VARIANTS["rope_iob_pca"], RunFolder(spark, runs, "run"), replace(COMPACT, max_epochs=3))
"""


def test_training_is_deterministic_across_core_counts(spark, data_root, tmp_path):
    weights = []
    data_dir = os.path.abspath(f"{data_root}/sf0.001")
    for cores in ("2", "4"):
        command = [
            sys.executable,
            "-c",
            CLUSTER_TRAINING_SCRIPT,
            cores,
            data_dir,
            f"{tmp_path}/{cores}",
        ]
        subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
        weights.append(
            load_model(spark, f"{tmp_path}/{cores}/run/model", "run").weights
        )
    np.testing.assert_array_equal(*weights)


def test_writes_run_asynchronously_and_in_order(spark):
    write_allowed, written = threading.Event(), []
    with writing_behind(spark) as submit:
        submit([lambda: write_allowed.wait(60) and written.append(1)])
        assert written == []
        write_allowed.set()
        submit([lambda: written.append(2)])
    assert written == [1, 2]


@pytest.mark.parametrize("n_later", [0, 1])
def test_write_failure_propagates_and_skips_subsequent_writes(spark, n_later):
    def fail():
        raise OSError("made-up loss of the storage")

    written = []
    with pytest.raises(OSError, match="made-up"), writing_behind(spark) as submit:
        submit([fail])
        for _ in range(n_later):
            submit([lambda: written.append(1)])
    assert written == []
