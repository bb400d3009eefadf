"""Helpers for creating a SparkSession, overriding its config temporarily, and running steps concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Spark's default of 4 MB would give a task only 32 landing files of a few kilobytes each.
_FILE_OPEN_COST = "256k"
CLEAN_CHECKPOINTS_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"
_BASE_SETTINGS = {
    CLEAN_CHECKPOINTS_SETTING: "true",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For steps that buffer a whole partition to sort or count it: in memory, rows take 10-20x their size on disk.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Maps (session ID, config key) to the original value, followed by the values of the active overrides.
_conf_overrides: dict[tuple[int, str], list[str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "ordermill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Every job also accepts an externally created session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_BASE_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def is_classic(spark: SparkSession) -> bool:
    """Return whether the session has a SparkContext and a local JVM. Spark Connect sessions have neither."""
    return hasattr(spark, "sparkContext")


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores. Use before expensive per-row operations."""
    num_cores = get_core_count(df.sparkSession)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def get_small_file_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings for reading many small files: one listing task per core and more files per read task."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_core_count(
            spark
        ),
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
    }


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings. Contexts may overlap across threads; the last to exit restores them."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, str(value)))
        yield


def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Temporarily apply tuning settings, skipping any that the session has set to a different value.

    The changes are visible to other threads, so use this only for settings that are safe to change mid-query.
    """
    applicable = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) in (None, str(value))
    }
    return overriding(spark, applicable)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session with extra settings. Use for settings that must not change during another thread's query."""
    cloned_session = spark.newSession()
    inherited_conf = cloned_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        try:
            if inherited_conf.get(key) != value:
                cloned_session.conf.set(key, str(value))
        except AnalysisException as error:
            # A session reused by getOrCreate also lists cluster-level settings, which no session can modify.
            if error.getCondition() not in (
                "CANNOT_MODIFY_CONFIG",
                "CANNOT_MODIFY_STATIC_CONFIG",
            ):
                raise
    return cloned_session


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _conf_overrides_lock:
        values = _conf_overrides.setdefault(
            (id(spark), key), [spark.conf.get(key, None)]
        )
        values.append(value)
    try:
        spark.conf.set(key, value)
        yield
    finally:
        with _conf_overrides_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _conf_overrides[id(spark), key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. An exception is raised only after every step has finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
