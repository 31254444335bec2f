"""Batch and streaming readers for the drop folder that receives the carrier's workbooks.

Each file has ``path`` (file name), ``location`` (full URI), ``file_size_bytes`` and ``modified_at``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, substring_index

from parcel_ledger.errors import MissingInputError
from parcel_ledger.functions.files import LOCK_FILE_PREFIX, WORKBOOK_SUFFIX
from parcel_ledger.sources.file_tasks import with_content, with_metadata
from parcel_ledger.sources.filesystem import FileSystem, escape_glob
from parcel_ledger.sources.scratch import materialize, materialize_all
from parcel_ledger.sources.tables import UNLIMITED_MAX_FILE_AGE

# Deduplication key: rows that match on these columns refer to the same file arrival.
ARRIVAL_KEY = ["location", "file_size_bytes", "modified_at"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_COLUMN_RENAMES = {
    "path": "location",
    "modificationTime": "modified_at",
    "length": "file_size_bytes",
}
_READER_OPTIONS = {
    "pathGlobFilter": f"*{WORKBOOK_SUFFIX}",
    # Disable partition discovery so a subfolder like ``year=2025`` is not read as a partition.
    "recursiveFileLookup": "true",
    # A listed file may have been removed, or archived by the first attempt of a replayed batch.
    "ignoreMissingFiles": "true",
}


def _with_file_name(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("path", substring_index("location", "/", -1))


def _filter_top_level_workbooks(files_df: DataFrame, folder: str) -> DataFrame:
    """Keep workbooks directly in the folder. Metadata filters apply before any file is opened."""
    depth = len([part for part in folder.split("/") if part])
    file_name = col("_metadata.file_name")
    is_top_level_workbook = (
        (regexp_count("_metadata.file_path", lit("/+")) == depth)
        & ~file_name.startswith(LOCK_FILE_PREFIX)
        & ~file_name.contains(":")
    )
    return _with_file_name(
        files_df.filter(is_top_level_workbook).withColumnsRenamed(_COLUMN_RENAMES)
    )


def _scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(**_READER_OPTIONS)
    return _filter_top_level_workbooks(reader.load(escape_glob(folder)), folder)


def _create_locations_df(spark: SparkSession, locations: list[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"location": pa.array(locations, pa.string())})
    )


def _find_skipped_workbooks(scanned_df: DataFrame, folder: str) -> DataFrame | None:
    """Return the workbooks skipped by Spark's file source, or None if there are none.

    Spark silently ignores empty files and names starting with ``_`` or ``.``, and cannot open
    names containing a colon. These files must still be loaded or reported. File counts are
    compared first, and the paginated listing is fetched only if the scan missed any.
    """
    spark = scanned_df.sparkSession
    listing = FileSystem(spark).children(folder, f"*{WORKBOOK_SUFFIX}")
    lock_files = FileSystem(spark).children(
        folder, f"{LOCK_FILE_PREFIX}*{WORKBOOK_SUFFIX}"
    )
    if len(listing) - len(lock_files) <= scanned_df.count():
        return None
    listed_df = _with_file_name(
        materialize_all(_create_locations_df(spark, page) for page in listing.pages())
    )
    workbooks_df = listed_df.filter(~col("path").startswith(LOCK_FILE_PREFIX))
    return materialize(
        with_metadata(workbooks_df.join(scanned_df, "location", "left_anti"))
    )


def list_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's top-level ``*.xlsx`` files, excluding lock files, without opening them."""
    folder = FileSystem(spark).require(folder)
    df = _scan_workbooks(spark, folder).drop("content")
    return (
        df
        if (skipped_df := _find_skipped_workbooks(df, folder)) is None
        else df.unionByName(skipped_df)
    )


def read_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files from ``list_drop_folder``, or a single file of any name, with ``content``.

    Raises ``MissingInputError`` if the path does not exist or contains no workbooks.
    """
    path = FileSystem(spark).require(path)
    if not FileSystem(spark).is_folder(path):
        return with_content(
            with_metadata(_with_file_name(_create_locations_df(spark, [path])))
        )
    files_df = _scan_workbooks(spark, path)
    if (skipped_df := _find_skipped_workbooks(files_df, path)) is not None:
        files_df = files_df.unionByName(with_content(skipped_df))
    if files_df.isEmpty():
        raise MissingInputError(f"There is no {WORKBOOK_SUFFIX} workbook in {path}")
    return files_df


def stream_drop_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream metadata for workbook paths that are new to Spark's file source, oldest first."""
    folder = FileSystem(spark).require(folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        **_READER_OPTIONS,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_MAX_FILE_AGE,
    )
    return _filter_top_level_workbooks(reader.load(escape_glob(folder)), folder).drop(
        "content"
    )
