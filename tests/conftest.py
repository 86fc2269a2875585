import os
import tempfile

import pytest

from plantlens.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plantlens-tests-")
    session = local_session("plantlens-tests", cores=4, shuffle_partitions=4, memory="4g",
                            checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()
