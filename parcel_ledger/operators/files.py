"""Identify incoming files by content hash and determine the ingest action for each."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, when

from parcel_ledger.functions.files import billing_period, content_hash, derived_uuid
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.loads import with_attempt_summary

HASH_COLUMN = "file_hash_sha256"


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its size and hash."""
    size = octet_length("content").cast("long")
    return files.withColumns(
        {"file_size_bytes": size, HASH_COLUMN: content_hash()}
    ).drop("content")


def extract_file_metadata(files: DataFrame) -> DataFrame:
    """Return each file's path, size, hash and the billing period from its filename suffix."""
    period = billing_period(col("path")).alias("detected_billing_period")
    return fingerprint_files(files).select(
        "path", "file_size_bytes", HASH_COLUMN, period
    )


def match_hashes_to_registry(fingerprints: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per content hash, with its ``first_path``, ``copies`` and ``file_id``.

    Unregistered content is flagged ``is_new`` and assigned an ID derived from its hash.
    """
    hash_summary = fingerprints.groupBy(HASH_COLUMN).agg(
        F.min("path").alias("first_path"),
        F.min("file_size_bytes").alias("file_size_bytes"),
        count("*").alias("copies"),
    )
    # Filter the registry with a semi join first to avoid shuffling it when the batch is small.
    registered = (
        registry.join(hash_summary, HASH_COLUMN, "left_semi")
        .groupBy(HASH_COLUMN)
        .agg(F.min("file_id").alias("file_id"))
    )
    return hash_summary.join(registered, HASH_COLUMN, "left").withColumns(
        {
            "is_new": col("file_id").isNull(),
            "file_id": coalesce("file_id", derived_uuid("file", HASH_COLUMN)),
        }
    )


def build_new_registry_rows(hash_summary: DataFrame, run_at: datetime) -> DataFrame:
    """Build registry rows for new content hashes, using ``first_path`` as the filename."""
    return hash_summary.filter("is_new").select(
        "file_id",
        col("first_path").alias("original_filename"),
        HASH_COLUMN,
        "file_size_bytes",
        billing_period(col("first_path")).alias("detected_billing_period"),
        lit(run_at).alias("first_seen_at"),
        lit(None).cast("string").alias("notes"),
    )


def join_content_metadata(
    fingerprints: DataFrame, hash_summary: DataFrame
) -> DataFrame:
    """Join each file to the metadata for its hash, handling skew from heavily duplicated files."""
    files = fingerprints.drop("file_size_bytes")
    return join_group_summary(
        files, hash_summary, [HASH_COLUMN], group_size="copies", spread_by="path"
    )


def classify_pending_files(
    fingerprints: DataFrame, registry: DataFrame, loads: DataFrame
) -> DataFrame:
    """Determine the ingest action for each file: SKIP, COPY (duplicate content), RETRY or LOAD."""
    hash_summary = with_attempt_summary(
        match_hashes_to_registry(fingerprints, registry), loads
    )
    action = (
        when(col("is_loaded"), "SKIP")
        .when(col("path") != col("first_path"), "COPY")
        .when(col("prior_attempts") > 0, "RETRY")
        .otherwise("LOAD")
    )
    return join_content_metadata(fingerprints, hash_summary).select(
        "path",
        when(~col("is_new"), col("file_id")).alias("file_id"),
        "prior_attempts",
        action.alias("action"),
    )
