"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run `jobs` in threads that inherit the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


class once(cached_property):
    """Thread-safe cached property that is computed only once. Concurrent callers share its result or exception."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        new_future: Future = Future()
        cached_future = instance.__dict__.setdefault(
            f"_{self.attrname}_outcome", new_future
        )
        if cached_future is new_future:
            try:
                new_future.set_result(self.func(instance))
            except BaseException as exc:
                new_future.set_exception(exc)
        return cached_future.result()
