"""Row visibility filters: a raw row is visible only if its load attempt is recorded as SUCCESS."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcel_ledger.operators.combine import anti_join
from parcel_ledger.operators.loads import has_status
from parcel_ledger.schemas import SUCCESS


def get_successful_load_ids(loads: DataFrame) -> DataFrame:
    """Return the distinct IDs of successful load attempts."""
    # Including status in the deduplication key forces a separate shuffle for a later join on the
    # ID. Adaptive query execution needs that shuffle to split a large load's skewed partition.
    successful_loads = loads.filter(has_status(SUCCESS)).select(
        "load_event_id", "status"
    )
    return successful_loads.distinct().drop("status")


def filter_loaded_rows(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Keep only rows from successful load attempts.

    Uses an inner join because Spark pushes a semi join below projections, which would shuffle
    entire raw arrays when a report needs only five fields.
    """
    return rows.join(get_successful_load_ids(loads), "load_event_id")


def filter_loaded_rows_without_shuffle(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter like ``filter_loaded_rows``, for rows that are expensive to shuffle.

    Reads the rows' load IDs eagerly. Few unsuccessful attempts leave rows behind, so their IDs can
    still be broadcast when those of the full load history cannot.
    """
    rows_with_load_id = rows.dropna(subset="load_event_id")
    load_ids = rows_with_load_id.select("load_event_id").distinct()
    unsuccessful_ids = load_ids.join(
        get_successful_load_ids(loads), "load_event_id", "left_anti"
    )
    return anti_join(rows_with_load_id, unsuccessful_ids, "load_event_id")
