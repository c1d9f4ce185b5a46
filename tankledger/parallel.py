"""Run independent Spark jobs concurrently, so that small jobs overlap with large ones."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in order. Failures are raised only after all finish."""
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
