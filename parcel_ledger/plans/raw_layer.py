"""Standalone jobs for individual load steps, for loaders that run outside ``plans.ingest``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from parcel_ledger.functions.cells import cells_from_json
from parcel_ledger.operators import loads, sheet_rows
from parcel_ledger.operators.files import (
    fingerprint_files,
    match_hashes_to_registry,
    build_new_registry_rows,
)
from parcel_ledger.operators.incoming import INSERTED, ROW_KEY, classify_incoming_rows
from parcel_ledger.operators.ranking import with_row_number
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import materialize


def register_files(store: RawStore, files: DataFrame, run_at: datetime) -> DataFrame:
    """Register files with new content hashes and return the registry with an ``is_new`` flag."""
    existing_registry = store.files()
    hash_matches = match_hashes_to_registry(
        materialize(fingerprint_files(files)), existing_registry
    )
    store.append_files(build_new_registry_rows(hash_matches, run_at))
    existing_ids = existing_registry.select("file_id", lit(False).alias("is_new"))
    return store.files().join(existing_ids, "file_id", "left").fillna({"is_new": True})


def start_loads(store: RawStore, run_at: datetime) -> DataFrame:
    """Start and return a load attempt for each registered file without a successful load."""
    started_loads = materialize(loads.start_loads(store.files(), store.loads(), run_at))
    store.record_loads(started_loads)
    return store.loads().join(
        started_loads.select("load_event_id", "attempt_number"), "load_event_id"
    )


def complete_loads(
    store: RawStore, decoded_rows: DataFrame, run_at: datetime
) -> DataFrame:
    """Mark in-progress loads with decoded sheets as SUCCESS and return the load history."""
    row_counts = sheet_rows.count_kept_rows(decoded_rows)
    store.record_loads(loads.complete_loads(store.loads(), row_counts, run_at))
    return store.loads()


def fail_loads(store: RawStore, updates: DataFrame, run_at: datetime) -> DataFrame:
    """Mark in-progress loads that reported a failure as FAILED and return the load history."""
    store.record_loads(loads.fail_loads(store.loads(), updates, run_at))
    return store.loads()


def merge_load_updates(store: RawStore, updates: DataFrame) -> DataFrame:
    """Merge valid status updates into the load history and return it. The merge is idempotent."""
    valid_updates = loads.filter_valid_updates(updates, store.files())
    store.record_loads(loads.get_changed_load_states(store.loads(), valid_updates))
    return store.loads()


def preview_row_ids(store: RawStore, decoded_rows: DataFrame) -> DataFrame:
    """Return the id that each retained row of a known load would be assigned if stored now."""
    retained_rows = materialize(sheet_rows.kept_rows(decoded_rows).drop("cells"))
    row_counts = retained_rows.groupBy("load_event_id").agg(
        count("*").alias("kept_rows")
    )
    attempts = store.loads().join(row_counts, "load_event_id")
    rows = sheet_rows.assign_row_ids(
        sheet_rows.number_rows(retained_rows), attempts, store.highest_row_id()
    )
    return rows.select(*ROW_KEY, "sheet_row", "file_id", "bronze_row_id")


def append_raw_rows(
    store: RawStore, incoming_rows: DataFrame, run_at: datetime
) -> DataFrame:
    """Append rows that satisfy the raw table's constraints, assigning ids in arrival order.

    Returns the outcome of every incoming row, with the stored values for inserted rows.
    """
    outcomes = materialize(
        classify_incoming_rows(
            incoming_rows, store.files(), store.loads(), store.rows()
        )
    )
    is_inserted = col("outcome") == INSERTED
    valid_rows = outcomes.filter(is_inserted)

    id_offset = store.reserve_row_ids(valid_rows.count())
    numbered_rows = with_row_number(
        valid_rows.select("arrival_id"), "place", [], ["arrival_id"]
    )
    # The JSON compresses well, so without the hint Spark underestimates its size and broadcasts it.
    store.append_rows(
        incoming_rows.join(
            numbered_rows.hint("shuffle_hash"), "arrival_id"
        ).withColumns(
            {
                "bronze_row_id": col("place") + id_offset,
                "raw_values": cells_from_json(col("raw_json")),
                "ingested_at": lit(run_at),
            }
        )
    )

    appended_rows = store.rows().filter(col("bronze_row_id") > id_offset)
    inserted_outcomes = valid_rows.join(
        appended_rows.select(*ROW_KEY, "raw_values"), ROW_KEY
    )
    return outcomes.filter(~is_inserted).unionByName(
        inserted_outcomes, allowMissingColumns=True
    )
