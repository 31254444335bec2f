"""Buffer streaming rows until their load has succeeded."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from parcel_ledger.operators.combine import (
    can_broadcast,
    join_group_summary,
    join_null_safe,
)
from parcel_ledger.operators.loads import has_status, is_closed
from parcel_ledger.operators.visibility import (
    filter_loaded_rows,
    get_successful_load_ids,
)
from parcel_ledger.schemas import FAILED
from parcel_ledger.session import temporary_defaults
from parcel_ledger.sources.batch_folders import list_committed_folders, write_folder
from parcel_ledger.sources.filesystem import FileSystem, escape_glob
from parcel_ledger.sources.scratch import materialize, scratch_scope
from parcel_ledger.sources.tables import read_parquet
from parcel_ledger.streaming.runner import (
    get_checkpoint_path,
    run_available_now,
    create_stream_reader,
)

RELEASED = "RELEASED"
REJECTED = "REJECTED"
WAITING = "WAITING"

# Key columns that CommittedRowBuffer requires on every row.
ROW_IDENTITY = ["load_event_id", "bronze_row_id"]

# One concurrent writer per state partition lets Spark skip the sort before a partitioned write.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def _count_rows_by_load(rows: DataFrame) -> DataFrame:
    return rows.groupBy("load_event_id").agg(count("*").alias("load_rows"))


def _join_loads(
    rows: DataFrame, load_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to their loads by broadcast if possible, otherwise salting large loads for skew."""
    join_keys = ["load_event_id"]
    if can_broadcast(load_counts, *join_keys):
        return join_null_safe(
            rows, broadcast(load_counts.drop("load_rows")), join_keys, how
        )
    joined = join_group_summary(
        rows,
        load_counts,
        join_keys,
        group_size="load_rows",
        spread_by="bronze_row_id",
        how=how,
        wide_rows=True,
    )
    return joined.drop("load_rows")


def _assign_state(rows: DataFrame, load_ids: DataFrame, state: str) -> DataFrame:
    """Assign ``state`` to rows whose load is in ``load_ids``, and WAITING to the rest.

    Only loads present in ``rows`` are looked up, which avoids joining the rows to the full load
    history. Usually few loads are waiting, so broadcasting just those avoids shuffling the rows.
    """
    known_states = load_ids.withColumn("state", lit(state))
    joined_loads = _count_rows_by_load(rows).join(known_states, "load_event_id", "left")
    load_states = materialize(joined_loads.fillna({"state": WAITING}))
    waiting_loads = load_states.filter(col("state") == WAITING)
    state_lookup = (
        waiting_loads if can_broadcast(waiting_loads, "load_event_id") else load_states
    )
    return _join_loads(rows, state_lookup, "left").fillna({"state": state})


class CommittedRowBuffer:
    """Persist a stream of rows and release each exactly once, after its load has succeeded.

    Each micro-batch is written to one ``arrived`` folder, partitioned into released and waiting
    rows. Waiting rows are released later by copying them to a ``freed`` folder. Each step is a
    single write, so a run can safely crash at any point. Rows never expire, and released rows are
    never retracted.
    """

    def __init__(self, rows: DataFrame, path: str) -> None:
        self._spark = rows.sparkSession
        self._rows = rows
        self._path = path

    def _stored(self, kind: str, state: str) -> DataFrame:
        committed_folders = set(list_committed_folders(self._spark, self._path, kind))
        partitions = FileSystem(self._spark).glob(self._path, f"{kind}-*/state={state}")
        committed_partitions = [
            p for p in partitions if posixpath.dirname(p) in committed_folders
        ]
        return read_parquet(self._spark, self._rows.schema, *committed_partitions)

    def _write(self, rows: DataFrame, name: str) -> None:
        with temporary_defaults(rows.sparkSession, _UNSORTED_WRITES):
            write_folder(rows.write.partitionBy("state"), self._path, name)

    def _waiting_loads(self) -> DataFrame:
        """Return the loads that still have unreleased rows in the buffer."""
        buffered = self._stored("arrived", WAITING)
        released = self._stored("freed", RELEASED)
        return _count_rows_by_load(buffered).exceptAll(_count_rows_by_load(released))

    def _waiting_rows(self, load_counts: DataFrame) -> DataFrame:
        """Return these loads' waiting rows, anti-joining only if a load is partially released."""
        buffered = _join_loads(self._stored("arrived", WAITING), load_counts)
        released = _join_loads(
            self._stored("freed", RELEASED).select(*ROW_IDENTITY), load_counts
        )
        if released.isEmpty():
            return buffered
        return buffered.join(released, ROW_IDENTITY, "left_anti").select(
            *buffered.columns
        )

    def _free(self, loads: DataFrame) -> None:
        releasable_loads = filter_loaded_rows(self._waiting_loads(), loads)
        if not releasable_loads.isEmpty():
            rows = self._waiting_rows(materialize(releasable_loads))
            self._write(rows.withColumn("state", lit(RELEASED)), "freed")

    def advance(self, loads: DataFrame) -> None:
        """Release waiting and new rows whose load succeeded in ``loads``, and buffer the rest."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not list_committed_folders(
                self._spark, self._path, f"arrived-{batch_id}"
            ):
                with scratch_scope():
                    with_state = _assign_state(
                        batch_df, get_successful_load_ids(loads), RELEASED
                    )
                    self._write(with_state, f"arrived-{batch_id}")

        with scratch_scope():
            self._free(loads)
        writer = self._rows.writeStream.foreachBatch(process_batch)
        run_available_now(self._spark, writer, get_checkpoint_path(self._path))

    def released(self) -> DataFrame:
        """Return the rows whose load has succeeded."""
        return self._stored("*", RELEASED)

    def waiting(self) -> DataFrame:
        """Return the buffered rows that have not been released."""
        return self._waiting_rows(materialize(self._waiting_loads()))

    def stream_released(self) -> DataFrame:
        """Return the released rows as a stream. Run it only between calls to ``advance``."""
        all_folders = FileSystem(self._spark).glob(self._path, "*-*")
        uncommitted = set(all_folders).difference(
            list_committed_folders(self._spark, self._path)
        )
        reader = create_stream_reader(self._spark, self._rows.schema).option(
            "recursiveFileLookup", "true"
        )
        rows = reader.parquet(f"{escape_glob(self._path)}/*-*/state={RELEASED}")
        for folder in map(posixpath.basename, uncommitted):
            rows = rows.filter(~col("_metadata.file_path").contains(f"/{folder}/"))
        return rows


def stream_committed_rows(
    rows: DataFrame, load_records: DataFrame, path: str
) -> DataFrame:
    """Consume the raw row and load record streams, and return every row with its ``state``.

    A row is RELEASED once its load has a SUCCESS record, regardless of arrival order.
    Until then it is REJECTED if the load has a FAILED record, and WAITING otherwise.
    """
    spark = rows.sparkSession
    history_path = f"{path}/loads"
    closed_loads = load_records.filter(is_closed()).select("load_event_id", "status")
    writer = closed_loads.writeStream.format("parquet").option("path", history_path)
    run_available_now(spark, writer, get_checkpoint_path(history_path))
    loads = read_parquet(spark, closed_loads.schema, history_path)

    buffer = CommittedRowBuffer(rows, f"{path}/rows")
    buffer.advance(loads)
    failed_load_ids = (
        loads.filter(has_status(FAILED)).select("load_event_id").distinct()
    )
    released = buffer.released().withColumn("state", lit(RELEASED))
    return released.unionByName(
        _assign_state(buffer.waiting(), failed_load_ids, REJECTED)
    )
