"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from flagfall.session import build_session
from flagfall.sinks.parquet import ParquetStore
from flagfall.storage import Location
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving, to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        local_cores=4,
        settings={
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def small_data():
    return str(data_folder("sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return str(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd_data():
    """Sample tables with many nulls, duplicate rows and duplicate keys."""
    if not data_folder("odd").exists():
        pytest.skip("there is no folder of odd tables")
    return str(data_folder("odd"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), made_up_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(
    scope="session", params=["small_data", "odd_data", "awkward_data", "empty_data"]
)
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def base(spark, tmp_path):
    """A per-test temporary directory used as the base path for source files."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def store(base):
    return ParquetStore(base / "tables")
