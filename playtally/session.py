"""SparkSession setup for command-line runs, and helpers that work with any session."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# These settings only reduce run time and storage; they do not affect results.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_THREADS = 8

_OVERRIDE_LOCK = threading.RLock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("playtally").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and survive executor loss.

    Only a local session may leave it unset, in which case a temporary directory is created and removed
    when the interpreter exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="playtally-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/playtally-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. The block holds a global lock, so keep it short."""
    with _OVERRIDE_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a bounded thread pool, under the caller's job group."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
