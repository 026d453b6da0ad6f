import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from seagrid.session import get_session

    ckpt = tempfile.mkdtemp(prefix="seagrid-tests-")
    s = get_session("seagrid-tests", master="local[4]", **{
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="seagrid-run-")
