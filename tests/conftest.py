import os
from pathlib import Path

import pytest

from starmart.runtime.session import build_session
from tests.support.landing import write_landing
from tests.support.odd_rows import generate_edge_case_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Tuned for running thousands of tiny jobs.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST and a half-hour offset; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """A landing folder of realistic extracts."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    """A landing folder with enough users to measure a model's accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """A landing folder of edge cases: nulls, ties, duplicates and boundary values."""
    return write_landing(
        tmp_path_factory.mktemp("odd"), generate_edge_case_extracts(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A landing folder whose extracts have no rows."""
    return write_landing(tmp_path_factory.mktemp("empty"), {})
