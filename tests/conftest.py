"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebell.session import create_session_builder
from closebell.sources.store import Store
from tests import odd_market
from tests.builders import LARGE_DATA_CONF, settings

JVM_OPTIONS = "-Xms2g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
# The tests only need query plans and stage-level metrics from the event log.
EXCLUDED_LOG_EVENTS = [
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_log_dir) -> Iterator[SparkSession]:
    session = (
        create_session_builder("closebell-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", event_log_dir.as_uri())
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(EXCLUDED_LOG_EVENTS))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        # Use a time zone whose hour and day boundaries both differ from UTC's.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return f"{samples}/sf0.1"


@pytest.fixture
def market(spark, tmp_path):
    """Return a factory that writes the given tables and returns ``(spark, data_dir)``."""
    return lambda **tables: (spark, odd_market.write(tmp_path, tables))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("odd"), odd_market.make_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
