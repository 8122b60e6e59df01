"""Running independent Spark jobs at the same time from one driver.

Writing many small tables one after another leaves most executors idle;
submitting the writes from a few driver threads lets Spark's scheduler run
them side by side. Any failure is raised once all submitted jobs have ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

MAX_PARALLEL_JOBS = 8


def run_all(tasks: Sequence[Callable[[], R]], parallel: int = MAX_PARALLEL_JOBS) -> list[R]:
    """Runs the callables concurrently and returns their results in order."""
    if len(tasks) <= 1 or parallel <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(parallel, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]
