"""Shared pieces of the streaming jobs: sources, triggers and idempotent sinks.

Sources are folders that tills land Parquet files in; a file stream source
picks up each new file once and records it in the query's checkpoint, so a
restarted query resumes after the last file it committed.

Sinks that ``foreachBatch`` writes are keyed by the micro-batch id: a batch
that is replayed after a failure overwrites its own ``batch_id=N`` folder, so
no row is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.schema import RAW_SCHEMA


def file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def checkout_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Checkout lines as an unbounded stream of landed Parquet files."""
    return file_stream(spark, folder, RAW_SCHEMA, file_glob, max_files_per_trigger)


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay replaces it."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def apply_trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer
