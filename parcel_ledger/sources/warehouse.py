"""Published tables, stored as plain Parquet folders that any SQL engine or dashboard can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcel_ledger.sources.filesystem import FileSystem, escape_glob
from parcel_ledger.sources.scratch import create_scratch_folder
from parcel_ledger.sources.tables import read_parquet

SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"

# Cannot collide with a data column, because normalized header names contain no hyphens.
_TABLE_COLUMN = "table-name"
_LINE_SORT_COLUMN = "invoice_date"


class Warehouse:
    """Tables stored as ``<root>/<layer>/table-name=<name>``.

    ``silver`` holds invoice lines, ``gold`` reports, and ``audit`` check results and rejected
    lines. Without a root, the tables are deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "warehouse")

    def path(self, layer: str, name: str) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/{layer}/{_TABLE_COLUMN}={name}"

    def has(self, layer: str, name: str) -> bool:
        """Return whether the table has been published."""
        return FileSystem(self.spark).exists(self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a published table."""
        return self.spark.read.parquet(escape_glob(self.path(layer, name)))

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back.

        A static overwrite deletes before it writes. Each table is therefore a partition of its
        layer, and dynamic partition overwrite replaces it only after all new files are written,
        so a failed job leaves the old table intact.

        Typed invoice lines are sorted by invoice date within each file. This needs no shuffle and
        lets queries for one month skip the row groups and pages of other months.
        """
        path = self.path(layer, name)
        fs = FileSystem(self.spark)
        previous_files = fs.glob(path, "part-*")
        output_df = df.withColumn(_TABLE_COLUMN, lit(name))
        if layer == SILVER and (_LINE_SORT_COLUMN, "date") in df.dtypes:
            output_df = output_df.sortWithinPartitions(_TABLE_COLUMN, _LINE_SORT_COLUMN)
        writer = output_df.write.partitionBy(_TABLE_COLUMN)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.root}/{layer}")
        if fs.glob(path, "part-*") == previous_files:
            # Dynamic overwrite is a no-op for empty input, so write the empty table explicitly.
            df.limit(0).write.mode("overwrite").parquet(path)
        return read_parquet(self.spark, df.schema, path)
