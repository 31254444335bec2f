"""Helpers for running Python code on executors and submitting Spark jobs concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

from parcel_ledger.session import apply_defaults

Result = TypeVar("Result")

_MAX_THREADS = 16


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches for Python workers at about 1 MB, unless the session sets its own limit.

    Spark's default of up to 10,000 rows is far too large when each row holds a whole file.
    """
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"})


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group. Results are returned in input order, and a failure is
    raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
