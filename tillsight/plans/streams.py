"""Streaming jobs over a folder of tables, run until all input is processed.

Each job streams one table file of ``tables_dir`` with an available-now
trigger and returns its result table. The checkpoint and the output live in
the session's output folder under a name derived from the source folder, so
running a job again resumes from its checkpoint: nothing new arrives and the
result is unchanged, with no row lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import storage
from tillsight.streaming import common, profile, sales, till


def stream_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    return storage.job_output(spark, tables_dir, "streams", job)


def table_files(tables_dir: str, name: str) -> str:
    """A pattern for a table's files, be it one file or a folder of part files."""
    return f"{tables_dir}/{name}.parque[t]"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.checkout_stream(spark, table_files(tables_dir, "checkout_lines"))


def stream_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_folder(spark, "clean_sales", tables_dir)
    sink = os.path.join(root, "sales_lines")
    common.run_to_end(sales.start_clean_sales(_lines(spark, tables_dir), sink, os.path.join(root, "checkpoint")))
    return sales.read_clean_sales(spark, sink)


def stream_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_folder(spark, "monthly_revenue", tables_dir)
    table = os.path.join(root, "monthly_revenue")
    common.run_to_end(sales.start_monthly_revenue(_lines(spark, tables_dir), table, os.path.join(root, "checkpoint")))
    return spark.read.parquet(table)


def stream_top_minor_categories_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_folder(spark, "top_minor_categories_by_month", tables_dir)
    table = os.path.join(root, "top_minor_categories_by_month")
    query = sales.start_top_minor_categories(_lines(spark, tables_dir), table, os.path.join(root, "checkpoint"))
    common.run_to_end(query)
    return spark.read.parquet(table)


def stream_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_folder(spark, "customer_profile", tables_dir)
    table = os.path.join(root, "profile_table")
    query = profile.start_customer_profile(_lines(spark, tables_dir), table, os.path.join(root, "profile_table_checkpoint"))
    common.run_to_end(query)
    return profile.read_customer_profile(spark, table)


def stream_ingest_till_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_folder(spark, "ingest_till_exports", tables_dir)
    exports = common.file_stream(spark, table_files(tables_dir, "till_exports"), till.TILL_EXPORT_SCHEMA)
    lines = os.path.join(root, "lines")
    query = till.start_till_ingest(exports, lines, os.path.join(root, "quarantine"), os.path.join(root, "checkpoint"))
    common.run_to_end(query)
    return till.read_batches(spark, lines)
