"""Track the current state of each load from the loader's stream of status records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct

from parcel_ledger.operators.loads import is_closed
from parcel_ledger.schemas import LIVE_LOAD_STATE_SCHEMA, LOAD_STATUSES
from parcel_ledger.sources.upsert_table import UpsertTable
from parcel_ledger.streaming.runner import upsert_changes

_STATE_COLUMNS = ("file_id", "status", "started_at", "finished_at", "rows_inserted")


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by ``update_id``.

    On a stream, Spark would shuffle all duplicates of a record to one task. Deduplicating per input
    partition first limits that skew, so a loader stuck in a retry loop cannot stall the job.
    """
    with_partition_id = records.withColumn("reader", spark_partition_id())
    return with_partition_id.dropDuplicates(["update_id", "reader"]).dropDuplicates(
        ["update_id"]
    )


def current_load_states(updates: DataFrame) -> DataFrame:
    """Return each load attempt's current state and distinct record count, from a table or stream.

    The state comes from the latest terminal record, or else the latest non-terminal one. This is a
    plain max aggregation, so it is independent of arrival order and batch boundaries. Records with
    a null load ID or an unknown status are ignored.
    """
    is_valid = col("load_event_id").isNotNull() & col("status").isin(*LOAD_STATUSES)
    records = updates.filter(is_valid).select(
        "update_id", "load_event_id", *_STATE_COLUMNS
    )
    latest = F.max(struct(is_closed().alias("is_closed"), "update_id", *_STATE_COLUMNS))
    records_by_load = _deduplicate_records(records).groupBy("load_event_id")
    return records_by_load.agg(
        *[latest[name].alias(name) for name in _STATE_COLUMNS],
        count("*").alias("record_count"),
    )


def stream_load_state(updates: DataFrame, path: str) -> DataFrame:
    """Upsert ``current_load_states`` into a table from a stream of status records."""
    table = UpsertTable(
        updates.sparkSession, path, LIVE_LOAD_STATE_SCHEMA, ["load_event_id"]
    )
    return upsert_changes(current_load_states(updates), table)
