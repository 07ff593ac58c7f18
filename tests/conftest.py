import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pricelens.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "pricelens-tests", shuffle_partitions=8,
                            checkpoint_dir=f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def duck_small(sf_small):
    from tests.frames import duck_connection
    return duck_connection(sf_small)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from tests.frames import duck_connection
    return duck_connection(odd_dir)
