"""Run a job's independent writes concurrently."""

import logging
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Enough to keep the cluster busy while any one write is planning, committing or waiting on straggler tasks.
MAX_CONCURRENT_WRITES = 12


class StepFailedError(RuntimeError):
    """Raised when a table or report cannot be written. Names the output and chains the original exception."""


def write_concurrently(
    spark: SparkSession, kind: str, names: Collection[str], write: Callable[[str], None]
) -> None:
    """Call `write` concurrently for each name, wait for all calls, then raise for the first name that failed."""

    def run_step(name: str) -> None:
        try:
            write(name)
        except Exception as error:
            raise StepFailedError(f"{kind} {name} failed") from error
        log.info("wrote %s %s", kind, name)

    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(run_step), name)
            for name in names
        ]
    for future in futures:
        future.result()
