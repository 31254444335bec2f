"""Inspect, read and move files on executors, given a DataFrame with a ``location`` column.

These helpers use PyArrow file systems because Spark's file source only reads files it lists itself.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import cache
from itertools import chain, count
from math import ceil
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.sources.scratch import materialize
from parcel_ledger.workers import register_modules_by_value

register_modules_by_value(__name__)

# Target input size per task. Decoding this much workbook data takes a few minutes.
BYTES_PER_TASK = 32 << 20

# Takes (file system, path, row) and returns the columns to add, or None to drop the row.
_FileAction = Callable[[pyarrow.fs.FileSystem, str, dict], dict | None]


def _split_location(location: str) -> tuple[str, str]:
    """Split a Spark file path into a PyArrow-compatible folder URI and a file name."""
    scheme, _, path = location.partition(":")
    folder, name = posixpath.split(path)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(folder, safe='/:@')}", name


def _for_each_file(
    files: DataFrame, action: _FileAction, added_columns_ddl: str
) -> DataFrame:
    schema = StructType(
        files.schema.fields + StructType.fromDDL(added_columns_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(pyarrow.fs.FileSystem.from_uri)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            uri, name = _split_location(row["location"])
            fs, folder = resolve_uri(uri)
            if added_columns := action(fs, posixpath.join(folder, name), row):
                yield pa.RecordBatch.from_pylist([row | added_columns], arrow_schema)

    return files.mapInArrow(process_partition, schema)


def _exists(fs: pyarrow.fs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound


def with_metadata(files: DataFrame) -> DataFrame:
    """Add ``file_size_bytes`` and ``modified_at``, dropping locations that are not files."""

    def get_metadata(fs: pyarrow.fs.FileSystem, path: str, _row: dict) -> dict | None:
        info = fs.get_file_info(path)
        return (
            {"file_size_bytes": info.size, "modified_at": info.mtime}
            if info.is_file
            else None
        )

    return _for_each_file(
        files, get_metadata, "file_size_bytes long, modified_at timestamp"
    )


def with_content(files: DataFrame) -> DataFrame:
    """Add ``content``, dropping files that no longer exist.

    Locations are repartitioned based on their total ``file_size_bytes`` before any file is
    opened, so content is never shuffled and only the requested files are read.
    """

    def read_content(fs: pyarrow.fs.FileSystem, path: str, _row: dict) -> dict | None:
        try:
            with fs.open_input_file(path) as file:
                return {"content": file.read()}
        except FileNotFoundError:
            return None

    num_files, total_bytes = files.agg(
        F.count("*"), zero_if_null(F.sum("file_size_bytes"))
    ).first()
    num_tasks = max(
        ceil(total_bytes / BYTES_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned_df = files.repartition(min(num_tasks, num_files) or 1, "location")
    return _for_each_file(repartitioned_df, read_content, "content binary")


def archive_files(files: DataFrame, archive: str, run_at: datetime) -> DataFrame:
    """Move files to ``<archive>/YYYY-MM`` on the same file system and add ``archived_to``.

    Name collisions are resolved by appending the run timestamp and, if needed, a counter, so no
    file is overwritten. Target names are materialized before any move to keep retries idempotent.
    """
    month = f"{run_at:%Y-%m}"
    archive_fs, archive_root = pyarrow.fs.FileSystem.from_uri(
        _split_location(f"{archive}/{month}")[0]
    )

    def choose_archive_path(fs: pyarrow.fs.FileSystem, path: str, _row: dict) -> dict:
        if not fs.equals(archive_fs):
            raise OSError(f"{path} is not on the file system of {archive}")
        folder, name = posixpath.split(path)
        stem, suffix = posixpath.splitext(name)
        timestamped_stem = f"{stem}__{run_at:%Y%m%d_%H%M%S}"

        def is_available(candidate: str) -> bool:
            used_by_sibling = candidate != name and _exists(fs, f"{folder}/{candidate}")
            return not used_by_sibling and not _exists(
                fs, f"{archive_root}/{month}/{candidate}"
            )

        candidates = chain(
            [name, timestamped_stem + suffix],
            (f"{timestamped_stem}-{n}{suffix}" for n in count(2)),
        )
        return {"archived_to": f"{month}/{next(filter(is_available, candidates))}"}

    def move_file(fs: pyarrow.fs.FileSystem, path: str, row: dict) -> dict:
        target = f"{archive_root}/{row['archived_to']}"
        if _exists(fs, path) and not _exists(fs, target):
            fs.create_dir(posixpath.dirname(target))
            fs.move(path, target)
        return {"has_moved": _exists(fs, target) and not _exists(fs, path)}

    planned_moves_df = materialize(
        _for_each_file(files, choose_archive_path, "archived_to string")
    )
    move_results_df = materialize(
        _for_each_file(planned_moves_df, move_file, "has_moved boolean")
    )
    return move_results_df.where("has_moved").drop("has_moved")
