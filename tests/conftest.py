"""Shared Spark session and data directory fixtures."""

import os

import pytest

from muster import build_session
from muster.operators.skew import HOT_ROWS_SETTING
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of jobs that are too short to benefit from the optimizing JIT compiler.
JAVA_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g -XX:TieredStopAtLevel=1"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a daylight saving time zone, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Create a session that forces large-table plans: no auto-broadcast, low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_ROWS_SETTING, "40")
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request):
    """Parametrize a test over the ``spark`` and ``strained`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)
