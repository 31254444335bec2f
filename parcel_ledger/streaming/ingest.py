"""Incrementally ingest the workbooks that have arrived since the last run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcel_ledger.plans.ingest import IngestOptions, ingest_files
from parcel_ledger.session import RECOMMENDED_SETTINGS, temporary_defaults
from parcel_ledger.sources.drop_folder import (
    ARRIVAL_KEY,
    list_drop_folder,
    stream_drop_folder,
)
from parcel_ledger.sources.file_tasks import with_content
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import materialize, scratch_scope
from parcel_ledger.streaming.runner import FILES_PER_BATCH, run_available_now

# By default Spark starts a task per 32 small files, and each task reports metrics to the driver.
_OPEN_COST = "spark.sql.files.openCostInBytes"


def ingest_new_files(
    store: RawStore,
    folder: str,
    checkpoint: str,
    options: IngestOptions = IngestOptions(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the folder's new workbooks and return per-file results, as ``ingest_files`` does.

    A file is new unless an earlier run left it in the folder with the same size and modification
    time. Only new files are read, and they are deduplicated by content hash. Batch replays are
    therefore idempotent, a failed file is not retried until it changes, and new content under an
    existing filename is ingested.
    """
    spark, run_id = store.spark, str(uuid.uuid4())

    def ingest_batch(files: DataFrame, _batch_id: int | None = None) -> None:
        seen_files = store.ingest_results().filter(col("archived_to").isNull())
        with scratch_scope():
            # Use a sort-merge join: a broadcast would collect the full history for every batch.
            new_files = materialize(
                files.join(seen_files.hint("merge"), ARRIVAL_KEY, "left_anti")
            )
            if not new_files.isEmpty():
                ingest_files(store, with_content(new_files), options, run_id)

    with temporary_defaults(spark, {_OPEN_COST: RECOMMENDED_SETTINGS[_OPEN_COST]}):
        file_stream = stream_drop_folder(spark, folder, files_per_batch)
        run_available_now(
            spark, file_stream.writeStream.foreachBatch(ingest_batch), checkpoint
        )
        # The stream emits each filename only once and skips some, so also list the folder.
        ingest_batch(list_drop_folder(spark, folder))
    return store.ingest_results(run_id)
