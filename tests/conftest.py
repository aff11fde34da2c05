import os
import tempfile

import pytest

from pickstar.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pickstar-test-")
    session = build_session(
        "pickstar-tests", master="local[4]", shuffle_partitions=4,
        conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
              "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
