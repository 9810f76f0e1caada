"""SparkSession setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_STEPS = 8

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One merchant or card can account for a third of payments; that skew justifies a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark otherwise records only mean block sizes, hiding the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Builds and micro-batches repeat the same small plans, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's config. Resource sizing uses cluster defaults."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a step to a thread pool, and wait for all steps on exit.

    Steps start in submission order, so a step can safely block on the result of an earlier one.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        yield lambda step, *args: pool.submit(
            inheritable_thread_target(spark)(step), *args
        )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that small jobs do not leave cores idle.

    Results are returned in input order. Exceptions propagate only after all steps have finished.
    """
    with side_by_side(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
