import os

import pytest

from sensorium.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="sensorium-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
