"""Read tables as streams and run streaming queries with the available-now trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from parcel_ledger.session import temporary_defaults
from parcel_ledger.sources.filesystem import FileSystem, escape_glob
from parcel_ledger.sources.tables import UNLIMITED_MAX_FILE_AGE
from parcel_ledger.sources.upsert_table import LAST_BATCH, UpsertTable

FILES_PER_BATCH = 10_000

# Corrections arrive months late, so state never expires and must be kept off-heap. Explicit
# session settings override these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A file source lists each batch's files again, by default with one task per file. It reads this
# setting from the session that defined the stream, for as long as the query runs.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader with no file age limit and a cap on files per micro-batch."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_MAX_FILE_AGE
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files as a stream."""
    path = escape_glob(FileSystem(spark).require(folder))
    return create_stream_reader(spark, schema, files_per_batch).parquet(path)


def get_checkpoint_path(table_path: str) -> str:
    """Return the checkpoint location, which is inside the table so that the two stay in sync."""
    return f"{table_path}/_checkpoint"


def _get_default_state_partitions(spark: SparkSession) -> int:
    """Return the default number of state partitions, which is fixed once a stream first starts.

    A cluster may still be scaling up at that point, so it gets at least Spark's default of 200.
    """
    sc = spark.sparkContext
    return max(sc.defaultParallelism, 1 if sc.master.startswith("local") else 200)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(_get_default_state_partitions(spark))
    }
    with temporary_defaults(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        # The query copies these settings on start, so the session can be restored immediately.
        with temporary_defaults(spark, _STATE_SETTINGS | shuffle_settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_changes(aggregated_df: DataFrame, table: UpsertTable) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's changed rows, and return the table.

    Spark replays an unfinished batch with the same batch ID, which the table applies only once.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch must still be computed, or Spark would not commit it to the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_available_now(
        aggregated_df.sparkSession, writer, get_checkpoint_path(table.path)
    )
    return table.read().drop(LAST_BATCH)
