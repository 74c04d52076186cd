import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_rows
from tests.outages import MAX_FAILURES
from tests.support import FAST_JVM_OPTIONS, write_feeds
from tillstream.storage.files import SharedPath
from tillstream.storage.workspace import Workspace
from tillstream.streaming.runner import Run, Trigger


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.stage.maxConsecutiveAttempts", 2 * MAX_FAILURES)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a half-hour UTC offset to expose any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_feeds(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_feeds(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, tmp_path)


@pytest.fixture
def run(folder):
    """Run config that processes available data and stops; reusing it resumes from the checkpoint."""
    return Run(folder / "checkpoint", Trigger.available_now(), parallelism=2)


@pytest.fixture
def workspace(spark):
    with Workspace(spark) as ws:
        yield ws
