import os
import tempfile
import time

import pytest

from monutally.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="monutally-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")
