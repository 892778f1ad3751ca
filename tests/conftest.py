"""Shared fixtures for the Spark session and test data directories."""

import logging
import os
from pathlib import Path

import pytest

from editpulse.operators import skew
from editpulse.schemas import FEED_LINE_SCHEMA
from editpulse.session import build_session, overridden
from editpulse.streaming.runner import StreamSettings
from tests.awkward_data import make_edge_case_tables
from tests.support import FileStreamFixture, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Query planning dominates on tiny inputs, and capturing call sites would slow it down.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # UTC+13:45, to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("editpulse tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamFixture:
    return FileStreamFixture(spark, tmp_path / "inbox")


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamFixture:
    return FileStreamFixture(spark, tmp_path / "feed", FEED_LINE_SCHEMA)


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate a large input: disable coalescing and auto-broadcast, and treat dominant keys as hot."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 1)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, spark_conf):
        yield


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="editpulse")
    return caplog
