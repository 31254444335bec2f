"""The audited raw layer: registered files, load attempts and raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcel_ledger.errors import MissingInputError
from parcel_ledger.schemas import LOAD_EVENT_SCHEMA, RAW_TABLES, TABLE_SCHEMAS
from parcel_ledger.sources.filesystem import FileSystem
from parcel_ledger.sources.scratch import create_scratch_folder
from parcel_ledger.sources.tables import read_parquet, table_path
from parcel_ledger.sources.upsert_table import LAST_BATCH, UpsertTable


class RawStore:
    """Three append-only tables under one root folder.

    ``file_registry`` has one row per distinct file content and ``invoice_row`` one per retained
    sheet row. Load attempts change state, so they are upserted into ``load_state``, which
    overlays a plain ``load_event`` table if the store was imported with one. An additional
    ``ingest_result`` table logs the outcome of every delivered file.

    Parquet has no transactions, so a raw row is considered committed only once its attempt is
    recorded as SUCCESS, the final write of an ingest. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, base: RawStore | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._base = base
        self._files = FileSystem(spark)
        self._load_states = UpsertTable(
            spark, f"{root}/load_state", LOAD_EVENT_SCHEMA, ["load_event_id"]
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> RawStore:
        """Open an existing store. Raises if there is none, to avoid publishing empty tables."""
        store = cls(spark, root)
        if not any(map(store._paths, RAW_TABLES)):
            raise MissingInputError(f"There is no raw store at {root}")
        return store

    def branch(self, root: str | None = None) -> RawStore:
        """Create a branch that inherits this store's data but writes to a separate folder.

        No data is copied, so a job can be tested against a store of any size. Without ``root``,
        the branch's writes are deleted when the application exits.
        """
        return RawStore(
            self.spark, root or create_scratch_folder(self.spark, "store"), base=self
        )

    def _paths(self, table_name: str) -> list[str]:
        base_paths = self._base._paths(table_name) if self._base else []
        path = table_path(self.root, table_name)
        return [*base_paths, path] if self._files.exists(path) else base_paths

    def _read(self, table_name: str) -> DataFrame:
        return read_parquet(
            self.spark, TABLE_SCHEMAS[table_name], *self._paths(table_name)
        )

    def _append(self, table_name: str, df: DataFrame) -> None:
        df.select(*TABLE_SCHEMAS[table_name].names).write.mode("append").parquet(
            table_path(self.root, table_name)
        )

    def files(self) -> DataFrame:
        """Return a snapshot of the file registry. Like all reads here, it excludes later writes."""
        return self._read("file_registry")

    def loads(self) -> DataFrame:
        """Return the current state of every load attempt."""
        if self._base:
            base_df = self._base.loads()
        else:
            base_df = self._read("load_event") if self._paths("load_event") else None
        return self._load_states.read(underlying=base_df).drop(LAST_BATCH)

    def rows(self) -> DataFrame:
        """Return all raw rows, including uncommitted rows from attempts that never succeeded."""
        return self._read("invoice_row")

    def tables(self) -> dict[str, DataFrame]:
        """Return all three tables by name. Child tables are read first to avoid orphaned rows."""
        return {
            "invoice_row": self.rows(),
            "load_event": self.loads(),
            "file_registry": self.files(),
        }

    def ingest_results(self, run_id: str | None = None) -> DataFrame:
        """Return the per-file results of one ingest run, or of all runs by default."""
        results_df = self._read("ingest_result")
        return results_df.filter(col("run_id") == run_id) if run_id else results_df

    def append_ingest_results(self, results_df: DataFrame) -> None:
        """Append the results of an ingest run."""
        self._append("ingest_result", results_df)

    def append_files(self, files_df: DataFrame) -> None:
        """Append registry rows. The file contents must not already be registered."""
        self._append("file_registry", files_df)

    def record_loads(self, states_df: DataFrame) -> None:
        """Atomically upsert load attempt states."""
        self._load_states.upsert(states_df, self._load_states.last_batch() + 1)

    def append_rows(self, raw_df: DataFrame) -> None:
        """Append raw rows with IDs allocated by ``reserve_row_ids``."""
        self._append("invoice_row", raw_df)

    def highest_row_id(self) -> int:
        """Return the high-water mark for row IDs in the store, which is at least 0.

        The raw table is scanned only for an imported store that has no ID reservations yet.
        """
        max_reserved_id = (
            self._read("row_id_reservation").agg(F.max("highest_row_id")).first()[0]
        )
        if max_reserved_id is not None:
            return max_reserved_id
        return max(self.rows().agg(F.max("bronze_row_id")).first()[0] or 0, 0)

    def reserve_row_ids(self, count: int) -> int:
        """Reserve the next ``count`` IDs and return the ID preceding them. IDs are never reused."""
        max_id = self.highest_row_id()
        reservation_df = self.spark.range(
            max_id + count, max_id + count + 1, numPartitions=1
        )
        self._append("row_id_reservation", reservation_df.toDF("highest_row_id"))
        return max_id

    def compact(self) -> list[str]:
        """Compact the load state table and return the obsolete folders."""
        return self._load_states.compact()
