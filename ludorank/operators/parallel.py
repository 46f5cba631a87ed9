"""Helpers for running independent Spark jobs concurrently and broadcasting values to tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 4

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Call `func` on each argument concurrently, so one job can use cores another leaves idle.

    The jobs inherit the caller's job group, tags, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]


def broadcast_with_code(spark: SparkSession, value: Result) -> Broadcast[Result]:
    """Broadcast a value of bounded size, along with any classes it needs from this package.

    A plain broadcast pickles classes by reference, which fails where the package is not installed.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
