"""Running independent Spark jobs side by side.

Spark schedules jobs submitted from several driver threads concurrently, so
writing many small, independent results (one per table or per report) keeps
the cluster busy instead of waiting for each job's tail in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

MAX_CONCURRENT_JOBS = 8


def run_all(tasks: Iterable[Callable[[], R]], workers: int = MAX_CONCURRENT_JOBS) -> list[R]:
    """Run the callables concurrently; results keep the tasks' order.

    The first failure is raised once every task has finished.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]
