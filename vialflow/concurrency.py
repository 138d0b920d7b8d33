"""Run independent Spark actions concurrently so that large tables do not block small ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    names: Iterable[str],
    action: Callable[[str], Result],
    max_workers: int = 4,
) -> dict[str, Result]:
    """Call `action` for each name in a thread pool. Errors are raised after all calls finish."""
    futures = {}
    with ThreadPoolExecutor(max_workers) as pool:
        for name in names:
            # Each call needs its own copy of the caller's job group and temporary storage context.
            thread_target = inheritable_thread_target(spark)(action)
            futures[name] = pool.submit(copy_context().run, thread_target, name)
    return {name: future.result() for name, future in futures.items()}
