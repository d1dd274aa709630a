"""Shared fixtures for the Spark session, test exports and temporary storage."""

import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayFolders
from ledgerloom.storage import Folder, ScratchDir
from tests.exports import write_export
from tests.hostile_ledger import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("ledgerloom-tests", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def hostile_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "hostile", "empty"])
def any_export(request) -> str:
    return request.getfixturevalue(f"{request.param}_export")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "tables"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.parquet(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def source(spark, tmp_path) -> DayFolders:
    return DayFolders(spark, str(tmp_path / "source"))


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
