"""Spark runtime helpers: session setup, shared temporary storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from throttlescope.sources.folders import Folder

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_JOIN_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reports and each streaming micro-batch use more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing one history run's month partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streaming queries keep state per IP address, which may not fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site costs a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("throttlescope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(conf or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder until it ends. On a cluster such a
    folder would differ from machine to machine, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="throttlescope-")
        Folder(spark, folder).remove_at_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated result to shared storage so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder until the application exits.

    Unlike a checkpoint, the Parquet copy supports column pruning and has a known size.
    """
    path = make_temp_path(frame.sparkSession, "table")
    materialized = _materialize_to_parquet(path, frame)
    Folder(frame.sparkSession, path).remove_at_exit()
    return materialized


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the Parquet copy when the context exits."""
    path = make_temp_path(frame.sparkSession, "staged")
    try:
        yield _materialize_to_parquet(path, frame)
    finally:
        Folder(frame.sparkSession, path).remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each action in this context as soon as it completes.

    Otherwise they fill executor disks until the next garbage collection. Use this for a sequence
    of steps that each write their output, since their shuffle files are never reused.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP, "true")


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash over sort-merge joins when all build partitions are small."""
    return _override_conf(spark, _HASH_JOIN_BYTES, "64m")


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _materialize_to_parquet(path: str, frame: DataFrame) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception is raised, so no writes are left in flight.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
