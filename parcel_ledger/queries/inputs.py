"""Shared query inputs, as DataFrames and as SQL fragments."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcel_ledger import layout
from parcel_ledger.functions.charges import CHARGE_KEY
from parcel_ledger.functions.files import is_workbook_name
from parcel_ledger.operators.lines import parse_and_classify_lines
from parcel_ledger.operators.reports import SHIPMENT_ATTRIBUTE_COLUMNS
from parcel_ledger.plans.models import read_visible_fields
from parcel_ledger.schemas import LINEAGE_COLUMNS
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.tables import read_table

# Fixed timestamp for queries that write to a branch, so their results are reproducible.
DEFAULT_RUN_AT = datetime(2025, 11, 24, 6, tzinfo=UTC)


def load_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows of successful loads, with their named fields as strings."""
    return read_visible_fields(RawStore.open(spark, folder))


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed and classified lines of all successful loads."""
    return parse_and_classify_lines(load_fields(spark, folder))


def read_inbox_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the workbooks from the ``inbox_file`` table, which represents a drop folder."""
    files = read_table(spark, folder, "inbox_file")
    return files.filter(is_workbook_name(col("path"))).select("path", "content")


LINEAGE_SQL = ", ".join(LINEAGE_COLUMNS)
CHARGE_KEY_SQL = ", ".join(CHARGE_KEY)


def typed_value_sql(name: str) -> str:
    """Build SQL that parses a string field as a date or number, returning null if invalid."""
    if name in layout.DATE_FIELDS:
        return f"""TRY_CAST(CASE
            WHEN regexp_matches({name}, '^0000|^[0-9/]*/0000$') THEN NULL
            WHEN regexp_matches({name}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}($|[ T])')
                THEN try_strptime({name}[:10], '%Y-%m-%d')
            WHEN regexp_full_match({name}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN try_strptime({name}, '%m/%d/%Y')
            WHEN regexp_full_match({name}, '[0-9]{{8}}') THEN try_strptime({name}, '%Y%m%d')
        END AS DATE)"""
    pattern, sql_type = (
        ("[+-]?[0-9]+", "INTEGER")
        if name in layout.INTEGER_FIELDS
        else ("[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "DECIMAL(18, 6)")
    )
    return f"TRY_CAST(if(regexp_full_match({name}, '{pattern}'), {name}, NULL) AS {sql_type})"


_FIELDS_SQL = ", ".join(
    f"nullif(trim(raw_values[{position + 1}], ' '), '') AS {name}"
    for name, position in layout.FIELD_POSITIONS.items()
)
_TYPED_FIELDS_SQL = ", ".join(
    f"{typed_value_sql(name)} AS {name}" for name in layout.TYPED_FIELDS
)
_SHIPMENT_ATTRIBUTES_SQL = ", ".join(
    f"min({column}) AS {column}" for column in SHIPMENT_ATTRIBUTE_COLUMNS
)

# WITH clause defining the CTEs staged, cells, fields, lines, shipments and rated_lines.
WITH_LINES_SQL = f"""
WITH RECURSIVE staged AS (
    FROM invoice_row
    WHERE load_event_id IN (SELECT load_event_id FROM load_event WHERE status = 'SUCCESS')
), cells AS (
    SELECT {LINEAGE_SQL}, generate_subscripts(raw_values, 1)::INTEGER AS col_index,
           nullif(trim(unnest(raw_values), ' '), '') AS cell_value
    FROM staged
), fields AS (
    SELECT {LINEAGE_SQL}, {_FIELDS_SQL} FROM staged
), lines AS (
    SELECT *, net_amount < 0 AS is_credit,
           if(tracking_number IS NOT NULL, 'shipment_line', 'non_shipment_line') AS line_type,
           CASE WHEN charge_category_code = 'SHP' AND charge_category_detail_code IN ('MAN', 'WWS')
                     AND charge_description_code IN ('1', '2', '3', '12') THEN 'BASE'
                WHEN charge_description_code = 'FSC' THEN 'FUEL'
                WHEN charge_description_code IN ('RES', 'HRS', 'RDR', 'RDC', 'LDR', 'LDC', 'DSR',
                     'SUI', 'CSG', 'CAR', 'PFC', 'PFR') THEN 'ACCESSORIAL'
                ELSE CASE charge_category_code
                    WHEN 'ADJ' THEN 'ADJUSTMENT' WHEN 'RTN' THEN 'RETURN' ELSE 'OTHER' END
           END AS charge_type,
           invoice_date - (isodow(invoice_date) - 1)::INTEGER AS week_start,
           date_trunc('month', invoice_date)::DATE AS invoice_month
    FROM (SELECT * REPLACE ({_TYPED_FIELDS_SQL}) FROM fields)
), shipments AS (
    SELECT tracking_number, {_SHIPMENT_ATTRIBUTES_SQL},
           sum(net_amount)::DECIMAL(28, 6) AS total_shipment_cost,
           sum(least(net_amount, 0))::DECIMAL(28, 6) AS total_credits,
           sum(greatest(net_amount, 0))::DECIMAL(28, 6) AS total_charges,
           count(*) AS line_count
    FROM lines WHERE line_type = 'shipment_line' GROUP BY tracking_number
), rated_lines AS (
    FROM lines WHERE line_type = 'shipment_line' AND billed_weight > 0
    QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY bronze_row_id) = 1
)"""

# WITH clause defining the CTE listed, which selects the workbooks in inbox_file.
WITH_LISTED_SQL = """
WITH listed AS (
    SELECT path, octet_length(content) AS file_size_bytes, sha256(content) AS file_hash_sha256,
           nullif(regexp_extract(path, '(?:^|_)([0-9]{6}|[0-9]{8})[.]xlsx$', 1), '')
               AS detected_billing_period
    FROM inbox_file
    WHERE NOT contains(path, '/') AND ends_with(path, '.xlsx') AND NOT starts_with(path, '~$')
)"""
