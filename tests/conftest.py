"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from ludorank.operators import skew
from ludorank.session import build_session
from ludorank.sources.folders import Folder
from tests.settings import override_settings
from tests.tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")

DEFAULT_TABLES = "awkward"

# Reduce compilation and allocation overhead, which dominates runtime on small inputs.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=400m",
]
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="data to run the jobs on: folders of TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", DEFAULT_TABLES).split(",")
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a Spark session outside the repository so that workers cannot import from it."""
    local_conf = {"spark.master": "local[*]", "spark.sql.shuffle.partitions": "8"}
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session(local_conf | LOW_OVERHEAD_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table plans by disabling auto-broadcast and lowering the salting threshold."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture
def data_dir(request, spark):
    """Yield a folder containing all input tables.

    The edge-case dataset (`awkward`) also uses large-table plans and a non-UTC session time zone.
    """
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        with override_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
            yield request.getfixturevalue("awkward_dir")
    elif request.param == "empty":
        yield request.getfixturevalue("empty_dir")
    else:
        yield os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def out(spark, tmp_path):
    """Return an empty output folder."""
    return Folder(spark, tmp_path / "out")
