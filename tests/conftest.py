from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from boursekit.session import build_session
from boursekit.sources.warehouse import Warehouse
from tests.samples import make_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession in a time zone with DST, to catch results that depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Path to six months of feeds for a small exchange."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Path to the same feeds as `market_dir`, for only a few companies."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to edge-case feeds with ties, nulls, duplicates and malformed values."""
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to empty feeds."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str | int], None]:
    """A function that sets a Spark config value for the duration of one test."""

    def set_conf(key: str, value: str | int) -> None:
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path / "warehouse"))
