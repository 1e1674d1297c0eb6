import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from rectune.session import build_session

    scratch = tempfile.mkdtemp(prefix="rectune-test-")
    session = build_session(
        "rectune-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="rectune-out-")
