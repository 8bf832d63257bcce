import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from closingbell.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="closingbell-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def scratch(spark) -> str:
    """A new folder under the session's checkpoint root for one test's writes."""
    from closingbell.session import fresh_location
    return fresh_location(spark, "test")
