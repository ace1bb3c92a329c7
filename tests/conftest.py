import os
import tempfile

import pytest

from motocat.session import build_session


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="motocat-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="motocat-test-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    from tests.helpers import duck_views
    return duck_views(sf001)


@pytest.fixture(scope="session")
def odd():
    path = data_root("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables beside the scale folders")
    return path


@pytest.fixture(scope="session")
def duck_odd(odd):
    from tests.helpers import duck_views
    return duck_views(odd)
