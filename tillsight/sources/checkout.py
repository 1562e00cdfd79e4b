"""Readers for the stored tables: checkout lines, till exports, product master."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_checkout_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout lines as the tills loaded them, all 18 columns."""
    return read_table(spark, tables_dir, "checkout_lines")


def read_till_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw till export lines: (file_id, line_no, raw bytes)."""
    return read_table(spark, tables_dir, "till_exports")


def read_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product master, one row per product code."""
    return read_table(spark, tables_dir, "product_catalog")
