import os
import tempfile

import pytest

from rankforge.config import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="rankforge-tests", master="local[4]", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")
