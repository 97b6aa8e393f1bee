"""Shared test fixtures: one Spark session and the sample, edge-case and empty datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from tests import odd_data
from tests.plan_log import PlanLog
from tests.tables import write_input_tables

# Each example runs a Spark job over many rows, so a few examples are enough.
hypothesis.settings.register_profile(
    "spark", max_examples=5, deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def event_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, event_dir: Path
) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(event_dir),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.rolling.enabled": "false",
        "spark.log.level": "ERROR",
        # On tables this small, query planning and repeated codegen compilation dominate the runtime.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Use a large UTC offset to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def cluster(
    spark: SparkSession,
    configure: Callable[[dict], None],
    monkeypatch: pytest.MonkeyPatch,
    tmp_path_factory: pytest.TempPathFactory,
) -> SparkSession:
    """Patch the session to simulate a cluster with a new checkpoint directory mounted on every node."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path_factory.mktemp("mounted"))})
    return spark


@pytest.fixture
def plans(spark: SparkSession, event_dir: Path) -> PlanLog:
    return PlanLog(spark, event_dir)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd") / "with space é", **odd_data.ROWS_BY_TABLE
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write input tables that are empty except for the saved model."""
    return write_input_tables(
        tmp_path_factory.mktemp("empty"),
        saved_model=odd_data.ROWS_BY_TABLE["saved_model"],
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
