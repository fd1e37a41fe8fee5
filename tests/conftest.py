"""Shared fixtures: a Spark session tuned for many small jobs, and the test data directories."""

import os
from pathlib import Path

import pytest

from beamledger.session import BROADCAST_BYTES, TASK_ROWS, build_session, clone_session
from beamledger.sources.workspace import Workspace
from tests.brute_force.basics import InputTables
from tests.odd_tables import generate_edge_case_tables, write_tables

FAST_STARTUP_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=256m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", FAST_STARTUP_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with thresholds low enough that small tables exercise the large-table code paths."""
    return clone_session(
        spark,
        {BROADCAST_BYTES: 0, TASK_ROWS: 60, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


@pytest.fixture(scope="session")
def compiled(spark):
    """Return a session with codegen enabled, as in production, that fails instead of falling back."""
    settings = {
        "spark.sql.codegen.wholeStage": True,
        "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
    }
    return clone_session(spark, {**settings, "spark.sql.codegen.fallback": False})


@pytest.fixture(params=["spark", "cramped"])
def either(request):
    """Parametrize a test over the ``spark`` and ``cramped`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Generate small input tables of edge-case rows."""
    return InputTables(
        write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())
    )


@pytest.fixture
def workspace(spark, odd, tmp_path):
    """Return an empty workspace that reads from the edge-case tables."""
    return Workspace(spark, odd.folder, tmp_path / "work space")
