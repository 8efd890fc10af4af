import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: streaming and iterative jobs")


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1; there is no default."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return folder


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def mid_root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session

    session = build_session("local[4]", app_name="quarry-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run in local mode, where a folder of this machine is the shared one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-ckpt-"))
    yield session
    session.stop()
