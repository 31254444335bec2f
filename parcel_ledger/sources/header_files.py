"""Read the CSV header file that defines the export's column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcel_ledger.sources.filesystem import FileSystem, escape_glob


def read_header_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 header file as a single ``(header_name, content)`` row."""
    text_df = spark.read.text(
        escape_glob(FileSystem(spark).require(path)), wholetext=True
    )
    return text_df.select(lit(path).alias("header_name"), col("value").alias("content"))
