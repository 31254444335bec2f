"""End-to-end pipeline: ingest, publish and run data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcel_ledger.plans.ingest import IngestOptions, ingest_invoices
from parcel_ledger.plans.models import read_raw_tables
from parcel_ledger.plans.publish import publish_layers
from parcel_ledger.plans.quality import run_declared_checks
from parcel_ledger.schemas import FAILED
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)


def run_full_pipeline(
    path: str,
    store: RawStore,
    warehouse: Warehouse,
    column_names: Sequence[str] | None = None,
    options: IngestOptions = IngestOptions(),
) -> dict[str, DataFrame]:
    """Ingest a drop folder, republish all tables, and return them by name.

    The result includes ``ingest_result`` with each file's outcome; failed files are also logged as
    errors. The declared checks run after publishing, and their results are written to
    ``quality_report``. A failed check only logs a warning; use ``build_with_checks`` to block
    publishing instead.
    """
    ingest_results = ingest_invoices(store, path, options)
    for file in ingest_results.filter(
        ingest_results.outcome == FAILED
    ).toLocalIterator():
        log.error("%s could not be loaded: %s", file.path, file.error_message)
    published = publish_layers(store, warehouse, column_names)
    check_results = run_declared_checks(read_raw_tables(store) | published)
    report = warehouse.replace(AUDIT, "quality_report", check_results)
    for check in report.filter("failures > 0").collect():
        log.warning("%s fails %s on %s: %d failures", *check)
    return published | {"quality_report": report, "ingest_result": ingest_results}
