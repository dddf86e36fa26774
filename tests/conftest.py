import os
import tempfile

import pytest

from tillroll.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = build_session(
        "local[8]", "tillroll-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
