"""Streaming file sources and a foreachBatch sink that publishes one store version per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.schemas import SCHEMAS
from shelfcast.session import session_settings
from shelfcast.sources import csv_exports
from shelfcast.sources.scratch import scratch_scope
from shelfcast.sources.store import Store, StoreVersion

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 8 * 1024**3

# Requests can be redelivered at any time, so their state is never evicted and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files under `input_dir` using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(input_dir)


def read_csv_line_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream raw lines from the CSV files under `input_dir`. Files are never split across micro-batches."""
    csv_exports.validate_input_path(spark, input_dir)
    reader = spark.readStream.options(
        **csv_exports.TEXT_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    return csv_exports.with_source_metadata(reader.text(input_dir), input_dir)


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    write_batch: Callable[[StoreVersion, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch` and publishes its output.

    The batch ID is published together with the tables, so a batch that Spark replays after a crash is
    applied exactly once, and `write_batch` always sees the tables as of the previous batch.
    The query runs every `trigger_interval` if set; otherwise it processes the available files and stops.
    """
    version = store.current()
    last_batch_key = f"last_batch_of_{job_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= version.notes.get(last_batch_key, -1):
            # This batch is already published, but Spark only commits its state store if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            write_batch(version, batch_df)
        version.notes[last_batch_key] = batch_id
        version.publish()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with session_settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()},
    ):
        return writer.option(
            "checkpointLocation", f"{store.root}/_checkpoints/{job_name}"
        ).start()
