"""Shared pytest fixtures. TEST_DATA_DIR must point to the directory of sample datasets."""

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import QueryRunner
from tillcast.frames import small_frame
from tillcast.session import CHECKPOINT_DIR_KEY, build_session
from tillcast.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tillcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On inputs this small, the JVM's C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST so that tests catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Session with auto-broadcast and partition coalescing disabled to mimic large-input plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample retail dataset with a few thousand customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset in which most rows are edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a version of the edge-case dataset with no purchases, customers or CSV records."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, rows=0)
    return str(data_dir)


@pytest.fixture(scope="session")
def runner(spark: SparkSession) -> Iterator[QueryRunner]:
    query_runner = QueryRunner(spark)
    yield query_runner
    query_runner.close()


@pytest.fixture
def frame(spark: SparkSession):
    """Factory that builds a DataFrame from rows and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, "test")
