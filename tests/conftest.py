import os
import tempfile

import pytest

from avlflow.session import get_session


@pytest.fixture(scope="session")
def spark():
    assert "TEST_DATA_DIR" in os.environ, "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
    session = get_session(
        "avlflow-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="avlflow-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
