"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import create_adversarial_session, write_tables
from viewmill.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session that retries failed tasks, as a cluster would."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory where every table except ``snapshot_files`` is empty."""
    snapshot_files = generate_edge_case_tables()["snapshot_files"]
    return write_tables(tmp_path_factory.mktemp("empty"), snapshot_files=snapshot_files)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> SparkSession:
    return create_adversarial_session(spark)
