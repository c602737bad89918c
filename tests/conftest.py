"""Shared fixtures for the Spark session, data directories and workspaces."""

import os
from pathlib import Path

import pytest

from affinity.runtime import Limit
from affinity.session import get_spark
from affinity.workspace import Workspace
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_spark(
        "affinity tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={temp_dir}",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, tmp_path, odd_dir) -> Workspace:
    """Create an empty workspace that reads the edge-case tables."""
    return Workspace(spark, str(tmp_path / "base"), data_dir=odd_dir)


@pytest.fixture
def configure(spark):
    """Override session settings or limits for one test, e.g. to force a large-data strategy."""
    original_settings = {}

    def set_conf(setting: Limit | str, value: object) -> None:
        key = setting.key if isinstance(setting, Limit) else setting
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
