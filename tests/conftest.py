"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from tests.support import QueryResults
from throttlescope.queries.inputs import AS_OF_VARIABLE
from throttlescope.runtime import build_session
from throttlescope.sources.store import Store

# On inputs this small, the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        # Allow one retry per task, since tasks can also be retried on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with one that has DST.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", autouse=True)
def sample_run_time() -> Iterator[None]:
    """Pin the as-of date for trailing periods to the last days of the sample data."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_VARIABLE, "2015-07-20")
        yield


@pytest.fixture(scope="session")
def sample(spark, data_root, tmp_path_factory) -> QueryResults:
    """Return the named query results for the sf0.01 sample tables plus edge-case rows."""
    sample_dir = tmp_path_factory.mktemp("sample")
    datasets.write_with_edge_cases(data_root / "sf0.01", sample_dir)
    return QueryResults(spark, sample_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
