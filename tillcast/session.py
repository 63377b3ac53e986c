"""Helpers for Spark session setup, checkpointing and concurrent job execution."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import ConfigurationError

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

_checkpoint_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are configured by ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing the Python call site of each expression dominates plan construction time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in spark.checkpoint.dir.

    A local session may leave it unset and gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(spark))
        return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Tree training and small writes are dominated by scheduling overhead, so overlapping them
    improves executor utilisation. All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
