"""Spark session setup: default configuration, code distribution and concurrent jobs."""

import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast, SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site per column slows down plans with hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName(__package__).config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to all executors, equivalent to ``--py-files``."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        path = Path(
            SparkFiles.getRootDirectory(), f"{__package__}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(path, "x") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        spark.sparkContext.addPyFile(str(path))
        _contexts_with_package.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def broadcast(model: T) -> Broadcast[T]:
    """Broadcast a model and ship the code workers need for it. Callers must check its size."""
    spark = SparkSession.active()
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    limit: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    If a job fails, running jobs finish and pending jobs are skipped.
    """
    stop_event = threading.Event()

    def run_job(job: Callable[[], T]) -> T | None:
        try:
            return None if stop_event.is_set() else job()
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), job) for job in jobs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            stop_event.set()
