"""Concurrent execution of job steps that mostly block, such as running small Spark jobs or building large plans."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    first_step: Callable[[], object],
    *other_steps: Callable[[], object]
) -> list:
    """Run independent steps concurrently and return their results in order.

    Each step inherits the caller's job group, session and `intermediate_scope`.
    Exceptions propagate only after all steps have finished, so none is left running.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in other_steps
        ]
        return [first_step(), *(future.result() for future in futures)]
