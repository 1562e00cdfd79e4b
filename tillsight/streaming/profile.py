"""The customer profile, maintained incrementally from streamed lines.

Each micro-batch is summed to what it adds: one row for each customer and major
category it touches, with the cents spent and the purchase dates. That row is all
that is written, so a batch costs as much as the customers in it. Sums and sets
of dates can be added up in any order, so the current table is the latest full
one plus the changes since.

When the changes since the last full table have as many rows as that table has,
they are folded into a new one. The table at least doubles between two such
steps or was read as often as it was written, so their cost per change stays the
same however large it grows.

A batch only reads what earlier batches wrote and replaces its own folders, so
replaying it after a failure changes nothing. A log row is written last; what it
doesn't name isn't read.

Category keys are all the major names seen so far, including those of lines
without a customer (kept under a null id), and missing keys read as 0, so a
category first seen late adds its key to every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.money import cents_to_money, exact_mean, sum_cents
from tillsight.operators.cleaning import clean_sales
from tillsight.plans.storage import write_table
from tillsight.schema import MONEY
from tillsight.streaming.common import apply_trigger

SCHEMA = "customer_id long, major_name string, cents long, dates array<date>"
#: One row per batch: its id, how many rows of changes it wrote, and those of the full table if it wrote one.
LOG_SCHEMA = "batch long, changed long, full long"
#: Changes are not folded before there are so many.
MIN_FOLDED = 100_000


def customer_changes(lines: DataFrame) -> DataFrame:
    """What new lines add: cents and dates per customer and major category.

    Sums start inside each scan task, so a card with very many lines reaches
    the shuffle as one row per category.
    """
    return (
        clean_sales(lines)
        .groupBy("customer_id", "major_name")
        .agg(F.coalesce(sum_cents("amount"), F.lit(0)).alias("cents"), F.collect_set("sale_date").alias("dates"))
    )


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "major_name").agg(F.sum("cents").alias("cents"), _all_dates().alias("dates"))


def _all_dates() -> Column:
    return F.array_distinct(F.flatten(F.collect_list("dates")))


def _current_rows(spark: SparkSession, table_path: str, before: int | None = None) -> tuple[DataFrame, int, int]:
    """The table's rows as of ``before``, not added up yet; how many are full ones, and how many changes."""
    log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(table_path, "log"))
    log = log if before is None else log.where(F.col("batch") < before)
    last = log.where("full is not null").orderBy(F.desc("batch")).select("batch", "full").first()
    last_full, n_full = last if last else (-1, 0)
    changes = log.where(F.col("batch") > last_full).agg(F.max("batch"), F.coalesce(F.sum("changed"), F.lit(0))).first()
    read = lambda kind: spark.read.schema(f"{SCHEMA}, batch long").parquet(os.path.join(table_path, kind))
    full = read("full").where(F.col("batch") == last_full)
    since = read("changes").where((F.col("batch") > last_full) & (F.col("batch") <= (last_full if changes[0] is None else changes[0])))
    return full.union(since).drop("batch"), n_full, changes[1]


def merge_batch(lines: DataFrame, table_path: str, batch_id: int, min_folded: int = MIN_FOLDED) -> None:
    """Add one micro-batch to the profile table."""
    spark = lines.sparkSession
    part = lambda kind: os.path.join(table_path, kind, f"batch={batch_id}")
    changes = write_table(customer_changes(lines), part("changes"))
    changed = changes.count()
    before, n_full, n_changes = _current_rows(spark, table_path, batch_id)
    full = None
    if n_changes + changed >= max(n_full, min_folded):
        full = write_table(_added_up(before.union(changes)), part("full")).count()
    write_table(spark.createDataFrame([(changed, full)], "changed long, full long").coalesce(1), part("log"))


def start_customer_profile(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the profile table up to date with streamed lines."""
    spark = lines.sparkSession
    for kind, schema in (("changes", SCHEMA), ("full", SCHEMA), ("log", "changed long, full long")):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(table_path, kind, "batch=-1"))
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, table_path, batch_id)).option(
        "checkpointLocation", checkpoint_path
    )
    return apply_trigger(writer, available_now, processing_time).start()


def read_customer_profile(spark: SparkSession, table_path: str) -> DataFrame:
    """The profile of every customer, with all category keys filled."""
    rows = _added_up(_current_rows(spark, table_path)[0])
    # Every category name seen, as one value (a scalar subquery over the distinct names).
    all_names = rows.where("major_name is not null").agg(F.array_sort(F.collect_set("major_name"))).scalar()
    named = F.collect_list(F.when(F.col("major_name").isNotNull(), F.struct("major_name", "cents")))
    current = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_all_dates().alias("dates"), F.sum("cents").alias("total_cents"), F.map_from_entries(named).alias("spend"))
    )
    filled = F.map_from_arrays(
        F.col("all_names"),
        F.transform("all_names", lambda k: cents_to_money(F.coalesce(F.try_element_at("spend", k), F.lit(0)))),
    )
    total, visits = cents_to_money(F.col("total_cents")), F.size("dates").cast("long")
    return current.select("*", all_names.alias("all_names")).select(
        "customer_id",
        visits.alias("visits"),
        total.alias("total_spend"),
        filled.alias("category_spend"),
        exact_mean(total, visits, scale=2, places=2).cast(MONEY).alias("avg_ticket"),
    )
