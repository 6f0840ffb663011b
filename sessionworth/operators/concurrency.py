"""Submit independent Spark jobs concurrently so that short stages do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from fractions import Fraction
from threading import Condition
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class WeightedSemaphore:
    """A semaphore that allows concurrent holders as long as their weights sum to at most 1."""

    def __init__(self) -> None:
        self._free, self._freed = Fraction(1), Condition()

    @contextmanager
    def one_of(self, num_slots: int) -> Iterator[None]:
        """Block until ``1 / num_slots`` of the capacity is free, and hold it until exit."""
        weight = Fraction(1, num_slots)
        with self._freed:
            self._freed.wait_for(lambda: self._free >= weight)
            self._free -= weight
        try:
            yield
        finally:
            with self._freed:
                self._free += weight
                self._freed.notify_all()


def max_concurrent_jobs(spark: SparkSession) -> int:
    """How many jobs may run at once: ``spark.sessionworth.concurrentJobs``."""
    return int(spark.conf.get("spark.sessionworth.concurrentJobs", "8"))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order.

    A failure cancels pending calls. The threads only submit jobs and wait. They inherit the
    caller's job group, so cancelling that group also cancels their jobs.
    """
    pool = ThreadPoolExecutor(max_concurrent_jobs(spark))
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
