"""Helpers for creating and configuring Spark sessions and running concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results. Adaptive query execution handles skew in joins and writes.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so partition size in bytes underestimates skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A single refresh or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` extend or override them."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("cartlake")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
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


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Return a ``session_settings`` context that applies only the ``settings`` not already set."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, defaults)


def run_concurrently(
    spark: SparkSession, func: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Call ``func(name)`` concurrently for each name so that independent jobs share the cluster.

    Waits for all calls to finish, then raises the first exception, if any, in ``names`` order.
    The calls inherit the caller's context variables, so they run within its ``scratch`` block.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
