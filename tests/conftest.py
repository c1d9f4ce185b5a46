"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tankledger.session import local_session
from tankledger.sources.tables import Folder
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward-1,empty",
        help="tables for the comparison with SQL: folders of TEST_DATA_DIR, awkward-<seed> or empty",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("datasets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = local_session(min(os.cpu_count(), 8), "4g")
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone far from UTC to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture
def joins(request, spark, monkeypatch):
    """With `salted`, force large-table join strategies: shuffle lookups and treat any repeated key as a hot key."""
    if request.param == "salted":
        monkeypatch.setattr("tankledger.operators.joins.BROADCAST_ROWS", 1)
        monkeypatch.setattr("tankledger.operators.joins.HOT_KEY_ROWS", 2)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plans_run(spark):
    """Provide a callable returning the physical plans executed during the test, including checkpoints and writes."""

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList(max(store.executionsCount() - 200, 0), 200)
        return [latest.apply(n) for n in range(latest.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    return lambda: "\n".join(
        run.physicalPlanDescription()
        for run in get_recent_executions()
        if run.executionId() > baseline_id
    )


@pytest.fixture
def bytes_read(spark):
    """Provide a callable returning the session's total bytes read from files, including state and checkpoints."""
    # Vectored reads would bypass the counter.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    yield lambda: sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


@pytest.fixture
def opened(monkeypatch):
    """Record the table directories and files read during the test."""
    paths, read_parts = [], Folder.read_parts
    monkeypatch.setattr(
        Folder, "read_parts", lambda *args: paths.extend(args[2]) or read_parts(*args)
    )
    return paths


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(2)
    )


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory) -> str:
    kind, _, seed = request.param.partition("-")
    if kind in ("awkward", "empty"):
        return write_tables(
            tmp_path_factory.mktemp(kind),
            **(generate_edge_case_tables(int(seed)) if seed else {})
        )
    return str(samples / request.param)
