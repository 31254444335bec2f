"""Data quality checks on the raw store, in-flight loads, invoice lines and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcel_ledger.layout import REQUIRED_FIELDS
from parcel_ledger.operators.checks import (
    AcceptedValues,
    AtLeast,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    offending_rows,
    offending_values,
)
from parcel_ledger.operators.combine import union_all
from parcel_ledger.plans import quality
from parcel_ledger.queries.inputs import WITH_LINES_SQL, load_lines
from parcel_ledger.queries.reports import WITH_REPORTS_SQL
from parcel_ledger.schemas import LOAD_STATUSES, TABLE_SCHEMAS
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.tables import read_table

KEY_CHECKS = (
    Unique("file_registry", "file_id"),
    Unique("file_registry", "file_hash_sha256"),
    Unique("file_registry", "original_filename"),
    Unique("load_event", "load_event_id"),
    Unique("invoice_row", "bronze_row_id"),
    Unique("load_update", "update_id"),
)
ROW_KEY_CHECKS = (
    UniqueCombination("invoice_row", "load_event_id,row_number"),
    UniqueCombination("incoming_row", "load_event_id,row_number"),
)
FOREIGN_KEY_CHECKS = (
    Relationship("load_event", "file_id", parent="file_registry"),
    Relationship("invoice_row", "file_id", parent="file_registry"),
    Relationship("incoming_row", "file_id", parent="file_registry"),
    Relationship("load_update", "file_id", parent="file_registry"),
    Relationship("invoice_row", "load_event_id", parent="load_event"),
    Relationship("incoming_row", "load_event_id", parent="load_event"),
)
STATUS_CHECKS = (
    AcceptedValues("load_event", "status", LOAD_STATUSES),
    AcceptedValues("load_update", "status", LOAD_STATUSES),
)
RANGE_CHECKS = (
    AtLeast("file_registry", "file_size_bytes", 0),
    AtLeast("load_event", "rows_read", 0),
    AtLeast("load_event", "rows_inserted", 0),
    AtLeast("load_update", "rows_read", 0),
    AtLeast("load_update", "rows_inserted", 0),
    AtLeast("invoice_row", "row_number", 1),
    AtLeast("incoming_row", "row_number", 1),
)


def _read_tables(
    spark: SparkSession, folder: str, *in_flight_tables: str
) -> dict[str, DataFrame]:
    """Read the raw store tables and the given in-flight loader tables, keyed by name."""
    raw_tables = RawStore.open(spark, folder).tables()
    return raw_tables | {
        name: read_table(spark, folder, name) for name in in_flight_tables
    }


def _violations_sql(check: Check) -> str:
    """Build a subquery for the values that violate a check, with their ``occurrences``."""
    column = check.column
    predicate = "true"
    min_occurrences = 1
    match check:
        case NotNull():
            predicate = f"{column} IS NULL"
        case AtLeast():
            predicate = f"{column} < {check.minimum}"
        case AcceptedValues():
            predicate = f"{column} NOT IN {check.values}"
        case Relationship():
            predicate = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {check.parent})"
        case Unique():
            predicate = f"{column} IS NOT NULL"
            min_occurrences = 2
        case UniqueCombination():
            min_occurrences = 2
    return f"""(
        SELECT '{check.table}' AS table_name, '{column}' AS column_name, {column},
               count(*) AS occurrences
        FROM {check.table} WHERE {predicate} GROUP BY {column} HAVING count(*) >= {min_occurrences}
    )"""


def _violating_values_sql(
    checks: tuple[Check, ...], value_alias: str, count_alias: str = "occurrences"
) -> str:
    return " UNION ALL ".join(
        f"""SELECT table_name, column_name, {check.column}::VARCHAR AS {value_alias},
                   occurrences AS {count_alias}
            FROM {_violations_sql(check)}""" for check in checks
    )


def _failure_counts_sql(checks: tuple[Check, ...]) -> str:
    row_level_checks = (NotNull, AtLeast, Relationship)
    return " UNION ALL ".join(
        f"""SELECT '{check.table}' AS table_name, '{check.name}' AS check_name,
                   '{check.column}' AS column_names,
                   coalesce(sum({"occurrences" if isinstance(check, row_level_checks) else 1}), 0)
                       ::BIGINT AS failures
            FROM {_violations_sql(check)}""" for check in checks
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each null required field in each invoice line."""
    checks = [NotNull("lines", name) for name in REQUIRED_FIELDS]
    id_columns = ["bronze_row_id", "file_id", "row_number"]
    violations = offending_rows(
        checks, {"lines": load_lines(spark, folder)}, id_columns
    )
    return violations.select("bronze_row_id", "column_name", "file_id", "row_number")


CHECK_NOT_NULL_SQL = WITH_LINES_SQL + " UNION ALL ".join(
    f"""SELECT bronze_row_id, '{name}' AS column_name, file_id, row_number
        FROM lines WHERE {name} IS NULL""" for name in REQUIRED_FIELDS
)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate key values and file names that were registered more than once."""
    duplicates = offending_values(
        KEY_CHECKS, _read_tables(spark, folder, "load_update")
    )
    return duplicates.withColumnRenamed("value", "repeated_value")


CHECK_UNIQUE_SQL = _violating_values_sql(KEY_CHECKS, "repeated_value")


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (load ID, row number) keys within the stored and incoming row tables."""
    tables = _read_tables(spark, folder, "incoming_row")
    return union_all(
        check.violations(tables).select(lit(check.table).alias("table_name"), "*")
        for check in ROW_KEY_CHECKS
    )


CHECK_UNIQUE_COMBINATION_SQL = " UNION ALL ".join(
    f"SELECT * EXCLUDE (column_name) FROM {_violations_sql(check)}"
    for check in ROW_KEY_CHECKS
)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return file and load foreign keys with no parent row, in stored and incoming data."""
    tables = _read_tables(spark, folder, "incoming_row", "load_update")
    orphans = offending_values(FOREIGN_KEY_CHECKS, tables)
    return orphans.withColumnsRenamed(
        {"value": "missing_key", "occurrences": "orphan_rows"}
    )


CHECK_RELATIONSHIPS_SQL = _violating_values_sql(
    FOREIGN_KEY_CHECKS, "missing_key", "orphan_rows"
)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return load statuses that are not among the accepted values."""
    invalid_statuses = offending_values(
        STATUS_CHECKS, _read_tables(spark, folder, "load_update")
    )
    return invalid_statuses.withColumnRenamed("value", "bad_value")


CHECK_ACCEPTED_VALUES_SQL = _violating_values_sql(STATUS_CHECKS, "bad_value")


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return negative sizes and counts, and row numbers below 1, each with its row key."""
    keyed_tables = {
        name: table.withColumn("row_key", table[0].cast("string"))
        for name, table in _read_tables(
            spark, folder, "incoming_row", "load_update"
        ).items()
    }
    return offending_rows(RANGE_CHECKS, keyed_tables, ["row_key"]).select(
        "table_name",
        "column_name",
        "row_key",
        col("value").cast("long").alias("bad_value"),
    )


CHECK_RANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{check.table}' AS table_name, '{check.column}' AS column_name,
               {TABLE_SCHEMAS[check.table].names[0]}::VARCHAR AS row_key,
               {check.column}::BIGINT AS bad_value
        FROM {check.table} WHERE {check.column} < {check.minimum}"""
    for check in RANGE_CHECKS
)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures for each of the 45 declared checks on the raw, line and report tables."""
    return quality.quality_report(RawStore.open(spark, folder))


QUALITY_REPORT_SQL = f"""{WITH_REPORTS_SQL},
    staged_rows AS (FROM staged), invoice_cells AS (FROM cells),
    wide_invoice_lines AS (FROM fields), curated_invoice_lines AS (FROM lines)
{_failure_counts_sql(quality.DECLARED_CHECKS)}
"""


def raw_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures for each unique, foreign key, range and not-null constraint on raw tables."""
    return quality.raw_constraint_report(RawStore.open(spark, folder))


RAW_CONSTRAINT_REPORT_SQL = _failure_counts_sql(quality.RAW_CONSTRAINTS)
