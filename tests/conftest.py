"""Shared fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from redtag.session import build_session
from tests.dirt import write_dirty_copy

DIRTY = "dirty"

# The tests run thousands of tiny Spark jobs, for which full JIT optimization never pays off.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DIRTY,
        help="the folder under TEST_DATA_DIR on which queries are compared with plain SQL; "
        f"'{DIRTY}' is a copy of sf0.01 with many more nulls, repeats and ties",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the unmodified sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables_dir(request, sample_dir, tmp_path_factory) -> str:
    """Return the directory of the dataset selected by ``--tables``."""
    dataset_name = request.config.getoption("--tables")
    if dataset_name == DIRTY:
        return write_dirty_copy(sample_dir, tmp_path_factory.mktemp(DIRTY))
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)


@pytest.fixture(scope="module")
def pool(spark):
    """Provide a thread pool to run slow queries concurrently; each uses one core on small data."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)
