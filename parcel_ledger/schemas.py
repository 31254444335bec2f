"""Explicit schemas for the stored tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

STARTED, SUCCESS, FAILED = LOAD_STATUSES = ("STARTED", "SUCCESS", "FAILED")

# The columns that trace any line back to its file, load attempt and row.
LINEAGE_COLUMNS = (
    "bronze_row_id",
    "file_id",
    "load_event_id",
    "row_number",
    "ingested_at",
)

FILE_REGISTRY_SCHEMA = (
    StructType()
    .add("file_id", StringType(), False)
    .add("original_filename", StringType(), False)
    .add("file_hash_sha256", StringType(), False)
    .add("file_size_bytes", LongType(), False)
    .add("detected_billing_period", StringType())
    .add("first_seen_at", TimestampType(), False)
    .add("notes", StringType())
)

LOAD_EVENT_SCHEMA = (
    StructType()
    .add("load_event_id", StringType(), False)
    .add("file_id", StringType(), False)
    .add("started_at", TimestampType(), False)
    .add("finished_at", TimestampType())
    .add("status", StringType(), False)
    .add("rows_read", LongType(), False)
    .add("rows_inserted", LongType(), False)
    .add("error_message", StringType())
    .add("loader_version", StringType())
)

INVOICE_ROW_SCHEMA = (
    StructType()
    .add("bronze_row_id", LongType(), False)
    .add("file_id", StringType(), False)
    .add("load_event_id", StringType(), False)
    .add("row_number", IntegerType(), False)
    .add("raw_values", ArrayType(StringType()), False)
    .add("ingested_at", TimestampType(), False)
)

ROW_ID_RESERVATION_SCHEMA = StructType().add("highest_row_id", LongType(), False)

INGEST_RESULT_SCHEMA = (
    StructType()
    .add("path", StringType(), False)
    .add("file_hash_sha256", StringType(), False)
    .add("file_id", StringType(), False)
    .add("load_event_id", StringType(), False)
    .add("outcome", StringType(), False)
    .add("rows_read", LongType(), False)
    .add("rows_inserted", LongType(), False)
    .add("error_message", StringType())
    .add("archived_to", StringType())
    .add("location", StringType(), False)
    .add("file_size_bytes", LongType(), False)
    .add("modified_at", TimestampType(), False)
    .add("run_id", StringType(), False)
    .add("started_at", TimestampType(), False)
)

INBOX_FILE_SCHEMA = (
    StructType()
    .add("path", StringType(), False)
    .add("modified_at", TimestampType(), False)
    .add("content", BinaryType(), False)
)

HEADER_FILE_SCHEMA = (
    StructType()
    .add("header_name", StringType(), False)
    .add("content", StringType(), False)
)

DECODED_ROW_SCHEMA = (
    StructType()
    .add("load_event_id", StringType(), False)
    .add("sheet_row", IntegerType(), False)
    .add("cells", ArrayType(StringType()), False)
)

INCOMING_ROW_SCHEMA = (
    StructType()
    .add("arrival_id", LongType(), False)
    .add("file_id", StringType())
    .add("load_event_id", StringType())
    .add("row_number", IntegerType())
    .add("raw_json", StringType())
    .add("sent_at", TimestampType(), False)
)

LOAD_UPDATE_SCHEMA = StructType(
    StructType().add("update_id", LongType(), False).fields
    + LOAD_EVENT_SCHEMA.toNullable().fields
)

RAW_TABLES = ("file_registry", "load_event", "invoice_row")

TABLE_SCHEMAS = {
    "file_registry": FILE_REGISTRY_SCHEMA,
    "load_event": LOAD_EVENT_SCHEMA,
    "invoice_row": INVOICE_ROW_SCHEMA,
    "row_id_reservation": ROW_ID_RESERVATION_SCHEMA,
    "ingest_result": INGEST_RESULT_SCHEMA,
    "inbox_file": INBOX_FILE_SCHEMA,
    "header_file": HEADER_FILE_SCHEMA,
    "decoded_row": DECODED_ROW_SCHEMA,
    "incoming_row": INCOMING_ROW_SCHEMA,
    "load_update": LOAD_UPDATE_SCHEMA,
}

# Schemas for incrementally updated tables, which must be readable while still empty.

_AMOUNT_TYPE = DecimalType(18, 6)
_TOTAL_TYPE = DecimalType(28, 6)

SHIPMENT_COST_SCHEMA = (
    StructType()
    .add("tracking_number", StringType())
    .add("invoice_date", DateType())
    .add("invoice_number", StringType())
    .add("account_number", StringType())
    .add("total_shipment_cost", _TOTAL_TYPE)
    .add("total_credits", _TOTAL_TYPE)
    .add("total_charges", _TOTAL_TYPE)
    .add("line_count", LongType())
)

WEEKLY_SPEND_SCHEMA = (
    StructType()
    .add("week_start", DateType())
    .add("invoice_line_rows", LongType())
    .add("shipment_count", LongType())
    .add("total_net_amount", _TOTAL_TYPE)
    .add("total_credits", _TOTAL_TYPE)
    .add("total_charges", _TOTAL_TYPE)
    .add("base_amount", _TOTAL_TYPE)
    .add("fuel_amount", _TOTAL_TYPE)
    .add("accessorial_amount", _TOTAL_TYPE)
    .add("adjustment_amount", _TOTAL_TYPE)
    .add("return_amount", _TOTAL_TYPE)
    .add("other_amount", _TOTAL_TYPE)
)

WEEK_SHIPMENT_SCHEMA = (
    StructType().add("week_start", DateType()).add("tracking_number", StringType())
)

# Row ID range a batch merges per load: (after_row_id, through_row_id]. The lower bound is optional.
MERGED_LOAD_SCHEMA = (
    StructType()
    .add("load_event_id", StringType())
    .add("after_row_id", LongType())
    .add("through_row_id", LongType())
    .add("new_rows", LongType())
    .add("merged_rows", LongType())
)

DUPLICATE_CHARGES_SCHEMA = (
    StructType()
    .add("invoice_number", StringType())
    .add("account_number", StringType())
    .add("tracking_number", StringType())
    .add("transaction_date", DateType())
    .add("charge_description_code", StringType())
    .add("charge_description", StringType())
    .add("net_amount", _AMOUNT_TYPE)
    .add("dup_count", LongType())
    .add("dup_total_amount", _TOTAL_TYPE)
)

LIVE_LOAD_STATE_SCHEMA = (
    StructType()
    .add("load_event_id", StringType())
    .add("file_id", StringType())
    .add("status", StringType())
    .add("started_at", TimestampType())
    .add("finished_at", TimestampType())
    .add("rows_inserted", LongType())
    .add("record_count", LongType())
)
