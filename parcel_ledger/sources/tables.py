"""Read tables with declared schemas, each stored in a folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcel_ledger.schemas import TABLE_SCHEMAS
from parcel_ledger.sources.filesystem import FileSystem, escape_glob

# ``maxFileAge`` for streams. By default Spark ignores files over a week older than the latest one.
UNLIMITED_MAX_FILE_AGE = "100000d"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read literal paths with an explicit schema. Returns an empty DataFrame if none are given."""
    if not paths:
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return spark.createDataFrame([], schema.toNullable()).limit(0)
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises ``MissingInputError`` if it does not exist."""
    return read_parquet(
        spark, TABLE_SCHEMAS[name], FileSystem(spark).require(table_path(folder, name))
    )
