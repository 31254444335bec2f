"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

from parcel_ledger.llm.arrays import run_bounds
from parcel_ledger.session import apply_defaults
from parcel_ledger.sources.scratch import materialize

# Row limit for broadcasting an id table. At this size the hash table takes about 30 MB.
MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without collisions."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()],
    )


def unnest_columns(df: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``outputs``, replacing columns with the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in outputs
    ]
    columns = {name: col("row")[name] for name in names} | outputs
    return df.select(*[column.alias(name) for name, column in columns.items()])


def stored(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    spark = df.sparkSession
    changed_keys = apply_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        return write(df)
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count an id table and add a broadcast hint if it is small. Otherwise the join shuffles."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def use_small_batches(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 1 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    apply_defaults(df.sparkSession, _SMALL_BATCH_CONF)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the Arrow batches as a tuple."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that no key spans batches. The input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = run_bounds(batch[key].to_numpy())[-2]
        if last_run_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)
