"""Shared fixtures: a Spark session, sample datasets and small synthetic datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from duelrank.session import build_session
from tests import folders


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session that retries failed tasks once and uses a time zone with DST gaps."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={os.devnull}",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return folders.write(
        tmp_path_factory.mktemp("odd"), **folders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return folders.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(folders.SCHEMAS, ())
    )


@pytest.fixture
def data(request: pytest.FixtureRequest) -> str:
    """Return the dataset directory selected by :func:`tests.folders.parametrize_datasets`."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables by disabling partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def jvm_abroad(spark: SparkSession) -> Iterator[None]:
    """Set the JVM default time zone to one that differs from both UTC and the session time zone."""
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Australia/Sydney"))
    yield
    time_zone_cls.setDefault(original_zone)
