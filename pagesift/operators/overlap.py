"""Run a job's independent steps concurrently to keep the executors busy."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def alongside[T](spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run `action` in a background thread during the `with` block. Wait for it on exit, and raise if either fails."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield future
        future.result()
