"""Streaming cleaning and streaming revenue reports.

* ``start_clean_sales``: stateless cleaning into an append-only, month-
  partitioned Parquet file sink. The file sink's own commit log makes the
  output exactly-once across restarts; late lines are cleaned like any other.
* ``start_monthly_revenue`` and ``start_top_minor_categories``: streaming
  aggregates kept in the state store, with no watermark, so a line arriving
  weeks late still changes its own month. Their state is one row per month,
  or per (month, minor category): a dimension, not a function of line count.
  Each micro-batch republishes the small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.money import net_revenue
from tillsight.operators.cleaning import clean_sales
from tillsight.operators.revenue import rank_by_value
from tillsight.schema import CLEAN_COLUMNS, MONEY
from tillsight.streaming.common import apply_trigger

#: Months whose files a task writes side by side; lines of any further month are sorted.
OPEN_MONTHS = 60
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def start_clean_sales(
    lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean streamed checkout lines and append them to a partitioned table.

    Each task keeps a file open for every month it meets, up to ``OPEN_MONTHS``,
    where Spark would otherwise hold and sort all its lines by month first. The
    file sink reads this setting from the session whenever it writes, so it
    stays set there, unless the session has a value of its own.
    """
    if int(lines.sparkSession.conf.get(OPEN_FILES_CONF)) == 0:
        lines.sparkSession.conf.set(OPEN_FILES_CONF, str(OPEN_MONTHS))
    writer = (
        clean_sales(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("sale_month")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return apply_trigger(writer, available_now, processing_time).start()


def read_clean_sales(spark: SparkSession, sink_path: str) -> DataFrame:
    """The cleaned table as committed by the file sink."""
    return spark.read.parquet(sink_path).select(*CLEAN_COLUMNS)


def start_monthly_revenue(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep net revenue per month current; each batch republishes the table."""
    totals = clean_sales(lines).groupBy("sale_month").agg(net_revenue().alias("revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("sale_month", F.col("revenue").cast(MONEY)).write.mode("overwrite").parquet(table_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return apply_trigger(writer, available_now, processing_time).start()


def start_top_minor_categories(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    n: int = 10,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each month's top n minor categories current, late lines included."""
    sums = (
        clean_sales(lines)
        .where(F.col("minor_name").isNotNull())
        .groupBy("sale_month", "minor_name")
        .agg(net_revenue().alias("revenue"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_by_value(batch, "revenue", "minor_name", n, by=["sale_month"])
        ranked.select("sale_month", "rank", "minor_name", "revenue").write.mode("overwrite").parquet(table_path)

    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return apply_trigger(writer, available_now, processing_time).start()
