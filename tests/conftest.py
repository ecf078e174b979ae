import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from reviewlens.session import build_session  # noqa: E402


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="reviewlens-tests", shuffle_partitions=8,
                            extra={"spark.sql.files.maxPartitionBytes": str(4 * 1024 * 1024)})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-test-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/../odd" if not os.path.isdir(f"{data_root()}/odd") else f"{data_root()}/odd"
