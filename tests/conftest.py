"""Shared SparkSession and directory fixtures."""

import os
from pathlib import Path

import pytest

from leadmart.session import build_session
from tests.awkward_sources import write_edge_case_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession with a large UTC offset to expose time zone dependencies."""
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The test tables are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    """Return the sample data directory for the scale factor that most tests use."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of synthetic tables with ties, nulls, duplicates and malformed values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_sources(folder, seed=1)
    return str(folder)


@pytest.fixture
def source_dir(tmp_path):
    """Create an empty directory for test-specific source tables."""
    folder = tmp_path / "sources"
    folder.mkdir()
    return str(folder)


@pytest.fixture
def warehouse_dir(tmp_path):
    """Return a warehouse path shared by all job runs within one test."""
    return str(tmp_path / "warehouse")
