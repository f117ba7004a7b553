import os

import pytest

from pumpcast.llm.lookups import BROADCAST_THRESHOLD_KEY


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def no_broadcasts(set_conf):
    """Disable broadcasting so that every lookup uses the large-table code path."""
    set_conf(BROADCAST_THRESHOLD_KEY, "-1")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
