import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pulsegrid.session import checkpoint_root


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a whole job over a test study")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("pulsegrid-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        checkpoint_root(session, tempfile.mkdtemp(prefix="pulsegrid-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
