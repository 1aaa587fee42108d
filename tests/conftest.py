import os

import pytest

from formweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("formweave-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.autoBroadcastJoinThreshold": "10m"})
    if not session.conf.get("spark.checkpoint.dir", None):
        import tempfile
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="formweave-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")
