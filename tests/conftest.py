from __future__ import annotations

import os

import pytest

from pumpcast.operators.hot_keys import SMALL_GROUP_SETTING
from pumpcast.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Lets streaming queries reuse Python workers and compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a time zone with DST and tiny Arrow batches to expose any dependence on either.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_tasks(set_conf):
    """Lower the hot-key threshold so that groups of just over 300 rows can qualify."""
    set_conf(SMALL_GROUP_SETTING, "300")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root):
    """Parametrize over the sample tables and the edge-case tables, whose skewed day exercises the hot-key path."""
    if request.param == "sample":
        return f"{data_root}/sf0.001"
    request.getfixturevalue("small_tasks")
    return request.getfixturevalue("odd_dir")
