import os
import tempfile

import pytest

from gridspark.session import build_session, ship_package


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = build_session(
        "local[4]",
        app="gridspark-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch},
    )
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-case-")
