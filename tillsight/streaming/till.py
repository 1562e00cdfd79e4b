"""Streaming ingestion of till export files.

Each landed Parquet file holds whole export files (header and data lines
together), so a micro-batch can bind every data line to its own file's header
without waiting for later batches. Parsed lines and quarantined lines are
written per batch under ``batch_id=N``; a replayed batch replaces its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.sources.till_csv import parse_till_exports
from tillsight.plans.storage import run_table
from tillsight.streaming.common import apply_trigger, write_batch

TILL_EXPORT_SCHEMA = "file_id bigint, line_no int, raw binary"


def start_till_ingest(
    exports: DataFrame,
    lines_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse each batch of export lines; append parsed and quarantined lines."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        result = parse_till_exports(batch, keep=lambda outcomes: run_table(outcomes, "till-outcomes"))
        write_batch(result.lines, lines_path, batch_id)
        write_batch(result.quarantine, quarantine_path, batch_id)

    writer = exports.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_path)
    return apply_trigger(writer, available_now, processing_time).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by the batches, without the batch id."""
    return spark.read.parquet(path).drop("batch_id")
