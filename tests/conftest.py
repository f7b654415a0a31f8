import os
import tempfile

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session("local[4]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{state}/state",
        "spark.driver.memory": "8g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
