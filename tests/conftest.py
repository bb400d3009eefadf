"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from ordermill.session import build_session, overriding
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run a lot of short-lived code, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
    }
    with build_session("ordermill-tests", settings) as session:
        yield session


@pytest.fixture
def as_if_large(spark):
    with overriding(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(request, spark):
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables_dir(request):
    """Return each test data directory in turn. The edge-case tables also run with ``LARGE_DATA_CONF``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
