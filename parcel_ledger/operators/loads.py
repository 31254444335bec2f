"""Load attempt lifecycle: state transitions from STARTED to SUCCESS or FAILED."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    shiftright,
    struct,
    substring,
    when,
)

from parcel_ledger.functions.files import derived_uuid
from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.schemas import (
    FAILED,
    LOAD_EVENT_SCHEMA,
    LOAD_STATUSES,
    STARTED,
    SUCCESS,
)

LOADER_VERSION = "v1"
MAX_ERROR_LENGTH = 5_000


def has_status(status: str) -> Column:
    """Return whether an attempt has the given status."""
    return col("status") == status


def is_closed() -> Column:
    """Return whether an attempt has a terminal status (SUCCESS or FAILED)."""
    return col("status").isin(SUCCESS, FAILED)


def _truncate_error(column_name: str) -> Column:
    return substring(column_name, 1, MAX_ERROR_LENGTH)


def with_attempt_summary(files_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Add ``prior_attempts``, ``is_loaded`` and ``last_failed_at`` to each file."""
    summary_df = loads_df.groupBy("file_id").agg(
        count("*").alias("prior_attempts"),
        bool_or(has_status(SUCCESS)).alias("is_loaded"),
        F.max(when(has_status(FAILED), col("started_at"))).alias("last_failed_at"),
    )
    # The summary is already partitioned by file_id. A broadcast would re-collect it per delivery.
    joined_df = files_df.join(summary_df.hint("merge"), "file_id", "left")
    return joined_df.fillna({"prior_attempts": 0, "is_loaded": False})


def open_attempts(
    files_df: DataFrame, run_at: datetime, *extra_key_columns: str
) -> DataFrame:
    """Add the columns of a new STARTED attempt to rows with ``file_id`` and ``prior_attempts``.

    ``extra_key_columns`` keep ids unique when one run makes several attempts for the same file.
    """
    key_parts = [
        "file_id",
        "prior_attempts",
        lit(run_at.isoformat()),
        *extra_key_columns,
    ]
    return files_df.withColumns(
        {
            "load_event_id": derived_uuid("load", *key_parts),
            "started_at": lit(run_at),
            "finished_at": lit(None).cast("timestamp"),
            "status": lit(STARTED),
            "rows_read": lit(0).cast("long"),
            "rows_inserted": lit(0).cast("long"),
            "error_message": lit(None).cast("string"),
            "loader_version": lit(LOADER_VERSION),
        }
    )


def close_attempts(outcomes_df: DataFrame, run_at: datetime) -> DataFrame:
    """Close attempts as FAILED if their ``error`` column is non-null, otherwise as SUCCESS."""
    return outcomes_df.withColumns(
        {
            "finished_at": lit(run_at),
            "status": when(col("error").isNull(), SUCCESS).otherwise(FAILED),
            "error_message": _truncate_error("error"),
        }
    )


def with_row_counters(attempts: DataFrame) -> DataFrame:
    """Set ``rows_read`` and ``rows_inserted`` to the attempt's ``kept_rows``."""
    row_count = col("kept_rows")
    return attempts.withColumns({"rows_read": row_count, "rows_inserted": row_count})


def start_loads(
    registry_df: DataFrame, loads_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Create an attempt, with its ``attempt_number``, for each file with no successful load."""
    pending_df = with_attempt_summary(registry_df.select("file_id"), loads_df).filter(
        ~col("is_loaded")
    )
    attempt_number = (col("prior_attempts") + 1).alias("attempt_number")
    return open_attempts(pending_df, run_at).select(
        *LOAD_EVENT_SCHEMA.names, attempt_number
    )


def complete_loads(
    loads_df: DataFrame, row_counts_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Return a SUCCESS record for each open attempt with ``kept_rows`` in ``row_counts_df``."""
    completed_df = with_row_counters(
        loads_df.filter(has_status(STARTED)).join(row_counts_df, "load_event_id")
    )
    outcomes_df = completed_df.withColumn("error", lit(None).cast("string"))
    return close_attempts(outcomes_df, run_at).select(*LOAD_EVENT_SCHEMA.names)


def fail_loads(
    loads_df: DataFrame, updates_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Return a FAILED record for each open attempt that ``updates_df`` reports as failed.

    The error message and row counts come from the latest failure update. A count that is null or
    lower than the stored one is ignored.
    """
    failure_record = struct("update_id", "rows_read", "rows_inserted", "error_message")
    failures_by_load = updates_df.filter(has_status(FAILED)).groupBy("load_event_id")
    failed_df = loads_df.filter(has_status(STARTED)).join(
        failures_by_load.agg(F.max(failure_record).alias("report")), "load_event_id"
    )
    outcomes_df = failed_df.withColumns(
        {
            "rows_read": greatest("rows_read", "report.rows_read"),
            "rows_inserted": greatest("rows_inserted", "report.rows_inserted"),
            "error": coalesce("report.error_message", lit("No reason was reported.")),
        }
    )
    return close_attempts(outcomes_df, run_at).select(*LOAD_EVENT_SCHEMA.names)


def filter_valid_updates(updates_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return the status updates that satisfy the load table's constraints."""
    valid_df = updates_df.filter(
        col("load_event_id").isNotNull()
        & col("started_at").isNotNull()
        & col("status").isin(*LOAD_STATUSES)
        & (col("rows_read") >= 0)
        & (col("rows_inserted") >= 0)
    )
    return valid_df.join(registry_df, "file_id", "left_semi")


def get_changed_load_states(loads_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the new or changed attempts to upsert, given valid status updates.

    Terminal statuses take precedence over STARTED, so a closed load never reopens. Ties are
    broken by the latest ``update_id``, with the stored row treated as the earliest.
    """
    state = struct(*LOAD_EVENT_SCHEMA.names)
    normalized_state = state.withField(
        "error_message", when(has_status(FAILED), _truncate_error("error_message"))
    )
    # The stored row has a null update_id, which sorts first.
    precedence = struct(is_closed(), "update_id", normalized_state.alias("state"))
    merged_df = (
        updates_df.unionByName(loads_df, allowMissingColumns=True)
        .groupBy("load_event_id")
        .agg(
            F.max(precedence)["state"].alias("winner"),
            F.max(when(col("update_id").isNull(), state)).alias("stored"),
        )
    )
    return merged_df.filter(~col("winner").eqNullSafe(col("stored"))).select("winner.*")


def summarize_file_loads(registry_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return each registered file with attempt counts by status, latest status and load time."""
    count_exprs = {
        "attempts": count("*"),
        "failed_attempts": count_if(has_status(FAILED)),
        "open_attempts": count_if(has_status(STARTED)),
        "success_loads": count_if(has_status(SUCCESS)),
    }
    summary_df = loads_df.groupBy("file_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        max_by("status", struct("started_at", "load_event_id")).alias("last_status"),
        F.min(when(has_status(SUCCESS), col("finished_at"))).alias("loaded_at"),
    )
    return registry_df.join(summary_df, "file_id", "left").fillna(0, list(count_exprs))


def reconcile_load_counts(loads_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconcile each load's ``rows_inserted`` with its stored rows and detect row number gaps."""
    row_number = col("row_number")
    # Encoding row numbers in 64-bit bitmaps gives an exact distinct count while shuffling
    # 1/64 as many rows.
    bitmask = when(row_number > 0, F.expr("shiftleft(1L, row_number % 64)"))
    bitmaps_df = raw_df.groupBy("load_event_id", shiftright(row_number, 6)).agg(
        count("*").alias("rows"),
        F.max(row_number).alias("highest"),
        bit_or(bitmask).alias("seen"),
    )
    missing_count = greatest(F.max("highest"), lit(0)) - zero_if_null(
        F.sum(bit_count("seen"))
    )
    stored_counts_df = bitmaps_df.groupBy("load_event_id").agg(
        F.sum("rows").alias("stored_rows"), missing_count.alias("missing_row_numbers")
    )

    has_mismatch = (col("stored_rows") != col("rows_inserted")) | (
        col("missing_row_numbers") > 0
    )
    reconciliation_status = (
        when(col("status").isNull(), "UNKNOWN_LOAD")
        .when(~has_status(SUCCESS) & (col("stored_rows") > 0), "LEFTOVER_ROWS")
        .when(has_status(SUCCESS) & has_mismatch, "MISMATCH")
        .otherwise("OK")
    )
    return (
        loads_df.select("load_event_id", "status", "rows_inserted")
        .join(stored_counts_df, "load_event_id", "full")
        .fillna(0, ["stored_rows", "missing_row_numbers"])
        .withColumn("verdict", reconciliation_status)
    )
