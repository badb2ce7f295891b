"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import awkward
from tests.support import SMALL_TASK_CONF, settings
from wallchart.plans.views import stop_view_refresh
from wallchart.queries.workspace import create_store_from_tables
from wallchart.runtime.session import get_session
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.store import Store

# The tests run thousands of tiny jobs, too short to amortize the cost of the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # The +05:45 offset exposes any hour or date that is not computed in UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture
def tiny_tasks(spark):
    with settings(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return the sample or edge-case data directory. The latter runs with small tasks so skewed groups are split."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path):
    yield Store(spark, str(tmp_path / "store"))
    stop_view_refresh(spark)


@pytest.fixture
def filled(spark, awkward_dir):
    yield create_store_from_tables(spark, awkward_dir, *RECORD_TABLES)
    stop_view_refresh(spark)
