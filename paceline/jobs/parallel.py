"""Run a job's independent writes concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps concurrently and return their results. All finish before any error is raised.

    Running small writes sequentially would leave most of the cluster idle. The steps inherit the
    caller's job group, so stopping a stream also cancels them.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
