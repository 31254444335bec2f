"""Lossless export of raw rows as JSON Lines, for exchange with systems without Parquet support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcel_ledger.functions.cells import cells_from_json
from parcel_ledger.schemas import LINEAGE_COLUMNS
from parcel_ledger.sources.filesystem import escape_glob

# Reading the ``raw_values`` array as a string yields its JSON text.
_EXPORT_SCHEMA = (
    "bronze_row_id bigint, file_id string, load_event_id string, row_number int, "
    "ingested_at timestamp, raw_values string"
)
_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_raw_rows(raw_df: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write the lineage columns and the ``raw_values`` array as JSON Lines.

    The folder must not already exist. The output is mostly ``null`` literals, so with
    ``compression="none"`` it is about 40 times the size of the table.
    """
    writer = raw_df.select(*LINEAGE_COLUMNS, "raw_values").write
    writer.options(**_OPTIONS, compression=compression).json(folder)


def import_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export with both ``raw_json`` and parsed ``raw_values``. Malformed lines raise."""
    reader = spark.read.schema(_EXPORT_SCHEMA).options(**_OPTIONS, mode="FAILFAST")
    export_df = reader.json(escape_glob(folder)).withColumnRenamed(
        "raw_values", "raw_json"
    )
    return export_df.withColumn("raw_values", cells_from_json(col("raw_json")))
