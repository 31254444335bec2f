"""A keyed Parquet table that supports upserts in numbered batches."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id
from pyspark.sql.types import IntegerType, StructType

from parcel_ledger.sources.batch_folders import list_committed_folders, write_folder
from parcel_ledger.sources.filesystem import FileSystem
from parcel_ledger.sources.tables import read_parquet

LAST_BATCH = "last_batch"

# Maximum number of folders that a read has to merge.
MAX_LIVE_FOLDERS = 12
# Maximum number of key ranges that a lookup pushes down to Parquet.
_LOOKUP_RANGES = 32


class _BatchFolder(NamedTuple):
    """A folder containing the changes from batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str

    @classmethod
    def at(cls, path: str) -> _BatchFolder:
        prefix, last, *first, _ = posixpath.basename(path).split("-")
        return cls(
            int(last if prefix == "batch" else first[0] if first else 0),
            int(last),
            path,
        )


class UpsertTable:
    """A merge-on-read table with one folder per batch. Reads return the latest row for each key.

    Batches store only changed rows, so write cost does not scale with table size. A batch is
    visible only once Spark commits its folder, so readers never see a partial batch and a failed
    job can simply retry. Batch IDs must increase, and concurrent writers are not supported. Files
    are sorted by key, and the smaller folders are compacted when there are too many.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self.path = path
        self._columns = schema.names
        self._stored_schema = StructType(list(schema.fields)).add(
            LAST_BATCH, IntegerType()
        )
        self._keys = list(keys)

    def _live_folders(self) -> list[_BatchFolder]:
        """Return the committed folders not superseded by a snapshot, oldest first."""
        folders = map(
            _BatchFolder.at,
            list_committed_folders(self._spark, self.path, "{batch,snapshot}"),
        )
        live_folders: list[_BatchFolder] = []
        for folder in sorted(folders, key=lambda folder: (folder.first, -folder.last)):
            if not live_folders or folder.last > live_folders[-1].last:
                live_folders.append(folder)
        return live_folders

    def _read(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        return read_parquet(
            self._spark, self._stored_schema, *[f.path for f in folders]
        )

    def _write(self, rows: DataFrame, name: str) -> None:
        write_folder(rows.sortWithinPartitions(*self._keys).write, self.path, name)

    def _merge(self, folders: Sequence[_BatchFolder]) -> None:
        # Range partitioning is reused by the window and gives files non-overlapping key ranges.
        merged_df = self._newest(self._read(folders).repartitionByRange(*self._keys))
        self._write(merged_df, f"snapshot-{folders[-1].last}-{folders[0].first}")

    def _make_room(self) -> None:
        """Compact at the folder limit, skipping old folders larger than all newer ones combined."""
        if len(live_folders := self._live_folders()) >= MAX_LIVE_FOLDERS:
            sizes = [
                FileSystem(self._spark).size(folder.path) for folder in live_folders
            ]
            while len(live_folders) > 2 and sizes[0] > sum(sizes[1:]):
                del live_folders[0], sizes[0]
            self._merge(live_folders)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for an empty table."""
        return max((folder.last for folder in self._live_folders()), default=-1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied. Raises for an unapplied out-of-order batch."""
        live_folders = self._live_folders()
        if not live_folders or batch_id > live_folders[-1].last:
            return False
        if any(folder.first <= batch_id <= folder.last for folder in live_folders):
            return True
        raise ValueError(
            f"Batch {batch_id} comes too late: {self.path} is at batch {live_folders[-1].last}."
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows, which must be unique by key. Replaying an applied batch is a no-op."""
        if not self.has_batch(batch_id):
            self._make_room()
            batch_df = rows.select(*self._columns, lit(batch_id).alias(LAST_BATCH))
            self._write(batch_df, f"batch-{batch_id}")

    def versions(self) -> DataFrame:
        """Return all stored row versions. For an insert-only table, these are the current rows."""
        return self._read(self._live_folders())

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self._keys).orderBy(desc(LAST_BATCH))
        ranked_df = versions_df.withColumn(
            "_age", row_number().over(latest_first_window)
        )
        return ranked_df.filter(col("_age") == 1).drop("_age")

    def read(self, underlying: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, with the ``last_batch`` that changed it.

        Rows in ``underlying`` are treated as older than every batch.
        """
        num_folders = len(self._live_folders())
        if underlying is None:
            return self._newest(self.versions()) if num_folders > 1 else self.versions()
        base_df = underlying.withColumn(LAST_BATCH, lit(-1))
        return (
            self._newest(base_df.unionByName(self.versions()))
            if num_folders
            else base_df
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for non-null keys in ``keys_df``, deduplicating only the matches.

        Range predicates covering the keys are pushed down so Parquet can skip files and pages.
        """
        if not self._live_folders():
            return self.versions()
        key = col(self._keys[0])
        partitioned_keys_df = keys_df.select(key).repartitionByRange(
            _LOOKUP_RANGES, key
        )
        bounds = F.min(key).cast("string"), F.max(key).cast("string")
        ranges = (
            partitioned_keys_df.groupBy(spark_partition_id()).agg(*bounds).collect()
        )
        in_key_range = reduce(
            or_, [key.between(low, high) for _, low, high in ranges], lit(False)
        )
        return self._newest(
            self.versions().filter(in_key_range).join(keys_df, self._keys, "left_semi")
        )

    def compact(self) -> list[str]:
        """Write the current rows as a single snapshot so reads do not have to merge batches.

        Returns all obsolete folders. They are left in place for in-flight readers, and cleanup is
        up to the table owner's retention policy.
        """
        if len(live_folders := self._live_folders()) > 1:
            self._merge(live_folders)
        committed_paths = list_committed_folders(
            self._spark, self.path, "{batch,snapshot}"
        )
        return sorted(
            set(committed_paths) - {folder.path for folder in self._live_folders()}
        )
