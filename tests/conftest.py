import os
from functools import partial
from pathlib import Path

import pytest

from kerbstream.session import build_session
from kerbstream.streaming.job import Run, Until
from tests import odd_feeds

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "kerbstream-tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """Return a directory of edge-case feeds, each shuffled and split across several files."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_feeds.write_shuffled(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, table in odd_feeds.tables().items():
        odd_feeds.deliver(data_dir, name, table.slice(0, 0))
    return data_dir


@pytest.fixture
def deliver(tmp_path):
    return partial(odd_feeds.deliver, tmp_path)


@pytest.fixture
def run(tmp_path):
    return Run(destination=str(tmp_path / "out"), until=Until.CAUGHT_UP)
