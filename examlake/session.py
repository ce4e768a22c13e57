"""SparkSession helpers. Cluster size, memory and storage are configured via ``spark-submit``."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no column statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single report can exceed the default of 100, forcing recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no session-scoped JARs, and artifact isolation slows every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Prevents one thread from mistaking another thread's temporary defaults for user settings.
_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "examlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the default settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str], required: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``required`` and any unset ``defaults``, restoring the original values on exit."""
    with _SETTINGS_LOCK:
        original_values = {
            name: spark.conf.get(name, None) for name in (*defaults, *required)
        }
        overrides = {
            name: value
            for name, value in defaults.items()
            if original_values[name] is None
        }
        overrides.update(required)
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in overrides:
                if original_values[name] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_values[name])


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that small stages do not leave executors idle.

    If a job fails, the others still run to completion before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
