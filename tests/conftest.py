import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetlens.session import configure


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("fleetlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        scratch = tempfile.mkdtemp(prefix="fleetlens-tests-")
        session = builder.config("spark.checkpoint.dir", scratch).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()
