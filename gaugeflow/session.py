"""Helpers for configuring a Spark session and running its jobs concurrently."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. Resource sizing is left to `spark-submit` and `settings`."""
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the `settings` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Call `set_defaults` on entry and unset the applied keys on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def side_by_side(
    spark: SparkSession, work: Callable[[Any], Any], items: Collection[Any]
) -> list[Any]:
    """Call `work` on each item concurrently and return the results. Spark jobs inherit the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
