"""Validate JSON rows sent by a loader against the raw table's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from parcel_ledger.functions.cells import is_json_row
from parcel_ledger.operators.combine import join_group_summary, join_lookup
from parcel_ledger.sources.scratch import materialize

INSERTED = "INSERTED"
ROW_KEY = ["load_event_id", "row_number"]


def _validate_rows(
    incoming: DataFrame, registry: DataFrame, loads: DataFrame
) -> DataFrame:
    """Return each row's first row-level validation error as ``fault``, or null if it is valid."""
    projected = incoming.select(
        "arrival_id", "file_id", *ROW_KEY, is_json_row(col("raw_json")).alias("is_json")
    )
    known_files = registry.select("file_id", lit(True).alias("has_file")).distinct()
    known_loads = loads.select("load_event_id", lit(True).alias("has_load")).distinct()
    error_code = (
        when(
            col("file_id").isNull()
            | col("load_event_id").isNull()
            | col("row_number").isNull()
            | col("is_json").isNull(),
            "MISSING_VALUE",
        )
        .when(col("row_number") < 1, "BAD_ROW_NUMBER")
        .when(col("has_file").isNull() | col("has_load").isNull(), "UNKNOWN_PARENT")
        .when(~col("is_json"), "BAD_JSON")
    )
    with_file = join_lookup(projected, known_files, "file_id", spread_by="arrival_id")
    with_load = join_lookup(
        with_file, known_loads, "load_event_id", spread_by="arrival_id"
    )
    return with_load.select("arrival_id", *ROW_KEY, error_code.alias("fault"))


def classify_incoming_rows(
    incoming: DataFrame, registry: DataFrame, loads: DataFrame, existing: DataFrame
) -> DataFrame:
    """Assign each row an ``outcome``: its validation error, ALREADY_STORED, REPEATED or INSERTED.

    Valid rows are deduplicated by load and row number, keeping the first to arrive. Only keys are
    shuffled, and existing keys are first filtered to the loads in the incoming batch.
    """
    validated = materialize(_validate_rows(incoming, registry, loads))
    invalid_rows = validated.filter(col("fault").isNotNull()).withColumnRenamed(
        "fault", "outcome"
    )
    valid_rows = validated.filter(col("fault").isNull()).drop("fault")

    load_ids = materialize(valid_rows.select("load_event_id").distinct())
    existing_keys = (
        existing.join(load_ids, "load_event_id", "left_semi").groupBy(*ROW_KEY).count()
    )
    key_summary = (
        valid_rows.groupBy(*ROW_KEY)
        .agg(F.min("arrival_id").alias("first_arrival"), count("*").alias("times_sent"))
        .join(existing_keys.withColumnRenamed("count", "times_stored"), ROW_KEY, "left")
    )
    outcome = (
        when(col("times_stored") > 0, "ALREADY_STORED")
        .when(col("arrival_id") == col("first_arrival"), INSERTED)
        .otherwise("REPEATED")
    )
    rows = join_group_summary(
        valid_rows,
        key_summary,
        ROW_KEY,
        group_size="times_sent",
        spread_by="arrival_id",
    )
    return rows.select("arrival_id", *ROW_KEY, outcome.alias("outcome")).unionByName(
        invalid_rows
    )
