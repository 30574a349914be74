"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run jobs concurrently so that small jobs and straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group, scheduler pool and scratch scope. If any fail, the first exception in
    submission order is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``job`` to each item concurrently. Uses up to one thread per item, so keep ``items`` small."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
