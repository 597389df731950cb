import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session(tmp):
    from marketlens.session import build_session
    return build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": tmp})


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    yield _session(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")
