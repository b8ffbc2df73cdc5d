"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Enough threads to keep executors busy between one job's stages.
_MAX_WORKERS = 4


def map_concurrently(spark: SparkSession, function: Callable, items: Iterable) -> list:
    """Apply `function` to each item in a thread pool and return the results in input order.

    Jobs inherit the caller's job group, so cancelling the group stops them.
    """
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]
