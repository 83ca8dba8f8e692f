"""Shared fixtures: the Spark session, the sample tables and a small edge-case market dataset."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.markets import write_edge_case_market
from tickloom import Ticks
from tickloom.learning.scaling import ModelInputs
from tickloom.operators.lookups import BROADCAST_BYTES_SETTING
from tickloom.operators.ordered import MIN_SLICE_ROWS_SETTING, SLICES_PER_TASK_SETTING
from tickloom.plans.inputs import load_scaled_features
from tickloom.runtime import create_session_builder

# Thousands of short queries need a large JIT code cache and a reusable young generation.
JAVA_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a UTC+05:45 time zone to expose time-zone-dependent behavior."""
    session = (
        create_session_builder("tickloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.defaultJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.buffer.pageSize", "1m")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def market(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case market tables and return their directory."""
    return write_edge_case_market(tmp_path_factory.mktemp("market"))


@pytest.fixture(scope="session")
def ticks(spark: SparkSession, market: str) -> Ticks:
    return Ticks.from_folder(spark, market)


@pytest.fixture(scope="session")
def inputs(spark: SparkSession, market: str) -> ModelInputs:
    return load_scaled_features(spark, market)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Force the code paths for very large inputs: sliced windows and salted joins."""
    configure(MIN_SLICE_ROWS_SETTING, 8)
    configure(SLICES_PER_TASK_SETTING, 50)
    configure(BROADCAST_BYTES_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
