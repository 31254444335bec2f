"""Tables appended to one batch folder at a time. Only committed folders are read."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

from parcel_ledger.sources.filesystem import FileSystem


def write_folder(writer: DataFrameWriter, table: str, name: str) -> None:
    """Write to ``<name>-<random>`` so output from failed attempts is neither read nor deleted."""
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{table}/{name}-{uuid.uuid4().hex[:12]}")


def list_committed_folders(
    spark: SparkSession, table: str, name: str = "*"
) -> list[str]:
    """List the folders with a ``_SUCCESS`` marker for ``name``, which may be a glob pattern."""
    return list(
        map(posixpath.dirname, FileSystem(spark).glob(table, f"{name}-*/_SUCCESS"))
    )
