"""Spark session and test data fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rotorwatch.operators.skew import GROUP_ROWS_CONF
from rotorwatch.session import TUNING_SETTINGS
from rotorwatch.sources.store import TableStore
from tests.awkward_fleet import write_edge_case_fleet, write_empty_fleet

SPARK_CONF = TUNING_SETTINGS | {
    # Results must not depend on the session time zone, so the tests use one far from UTC.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
    "spark.driver.memory": "4g",
    # The optimising JIT compiler is not worth its overhead for short runs on small data.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .config(map=SPARK_CONF)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """A session that forces large-scale code paths: no auto-broadcast, and most keys are hot."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(GROUP_ROWS_CONF, "10")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def tiny_fleet():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_fleet():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory):
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory):
    return write_empty_fleet(tmp_path_factory.mktemp("empty"))
