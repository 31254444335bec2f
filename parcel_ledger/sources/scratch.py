"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
optimizer accurate size statistics, so Spark broadcasts it only if it is actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from parcel_ledger.errors import LedgerError
from parcel_ledger.sources.filesystem import FileSystem, TemporaryFolder
from parcel_ledger.sources.tables import read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders of the tables materialized in the innermost ``scratch_scope``.
_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise LedgerError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcel-ledger-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    parent = _get_shared_folder(spark)
    return FileSystem(spark).temporary_folder(
        parent, f"ledger-{label}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted at application exit."""
    return _create_temp_folder(spark, label).path


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return read_parquet(df.sparkSession, df.schema, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a temporary Parquet table and read it back.

    The table is deleted when the enclosing ``scratch_scope`` exits, or else at application exit.
    """
    return materialize_all([df])


def materialize_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize the union of one or more DataFrames, holding only one at a time."""
    folder = None
    for df in dfs:
        if not folder:
            folder = _create_temp_folder(df.sparkSession, "table")
            _scoped_temp_folders.get([]).append(folder)
        materialized_df = _write_and_read(df, folder.path)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables this thread materializes in the block and delete them on exit.

    Yields a ``materialize`` bound to the outer scope, for results that must outlive the block.
    """
    materialize_result = partial(copy_context().run, materialize)
    folders = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield materialize_result
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def storing_only_the_result[**P](
    func: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as materialize_result:
            return materialize_result(func(*args, **kwargs))

    return wrapper


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame only for the duration of the ``with`` block."""
    folder = _create_temp_folder(df.sparkSession, "staged")
    try:
        yield _write_and_read(df, folder.path)
    finally:
        folder.remove()
