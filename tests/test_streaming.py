"""Streaming jobs equal their batch versions, also across a stop and restart."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tillsight.operators import cleaning, customers, revenue
from tillsight.plans import jobs, streams
from tillsight.sources.till_csv import parse_till_exports
from tillsight.streaming import common, profile, sales, till

PARTS = 4


def land_in_arrival_order(source: str, landing: str, parts: int = PARTS) -> list[str]:
    """Split a table into files in received_at order, as tills would deliver them."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    os.makedirs(landing, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _staged(scratch, folder):
    staged = os.path.join(scratch, "staged")
    files = land_in_arrival_order(f"{data_dir(folder)}/checkout_lines.parquet", staged)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return files, landing


def _land(files, landing):
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def _run_twice(spark, files, landing, start):
    """Land half the files, run to the end, land the rest, restart from the checkpoint."""
    _land(files[: PARTS // 2], landing)
    common.run_to_end(start(common.checkout_stream(spark, landing, max_files_per_trigger=1)))
    _land(files[PARTS // 2 :], landing)
    common.run_to_end(start(common.checkout_stream(spark, landing, max_files_per_trigger=1)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_sales_stream_restarts_exactly_once(spark, scratch_dir, folder):
    files, landing = _staged(scratch_dir, folder)
    sink, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _run_twice(spark, files, landing, lambda lines: sales.start_clean_sales(lines, sink, ck))
    expected = cleaning.clean_sales(spark.read.parquet(f"{data_dir(folder)}/checkout_lines.parquet"))
    assert_same_rows(spark_rows(sales.read_clean_sales(spark, sink)), spark_rows(expected), folder)


def test_clean_sales_stream_writes_months_side_by_side(spark, scratch_dir):
    files, landing = _staged(scratch_dir, "odd")
    _land(files, landing)
    spark.conf.unset(sales.OPEN_FILES_CONF)
    sink, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    common.run_to_end(sales.start_clean_sales(common.checkout_stream(spark, landing), sink, ck))
    # Tasks that hold no more than open files need no sort, whatever their number of lines.
    assert int(spark.conf.get(sales.OPEN_FILES_CONF)) >= sales.read_clean_sales(spark, sink).select("sale_month").distinct().count()


@pytest.mark.parametrize("folder", ["odd"])
def test_monthly_revenue_stream(spark, scratch_dir, folder):
    files, landing = _staged(scratch_dir, folder)
    table, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _run_twice(spark, files, landing, lambda lines: sales.start_monthly_revenue(lines, table, ck))
    expected = revenue.monthly_revenue(cleaning.clean_sales(spark.read.parquet(f"{data_dir(folder)}/checkout_lines.parquet")))
    assert_same_rows(spark_rows(spark.read.parquet(table)), spark_rows(expected), folder)


@pytest.mark.parametrize("folder", ["odd"])
def test_top_minor_categories_stream(spark, scratch_dir, folder):
    files, landing = _staged(scratch_dir, folder)
    table, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _run_twice(spark, files, landing, lambda lines: sales.start_top_minor_categories(lines, table, ck))
    batch = cleaning.clean_sales(spark.read.parquet(f"{data_dir(folder)}/checkout_lines.parquet"))
    expected = revenue.top_minor_categories_by_month(batch)
    assert_same_rows(spark_rows(spark.read.parquet(table)), spark_rows(expected), folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_profile_stream(spark, scratch_dir, folder):
    files, landing = _staged(scratch_dir, folder)
    table, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _run_twice(spark, files, landing, lambda lines: profile.start_customer_profile(lines, table, ck))
    batch = cleaning.clean_sales(spark.read.parquet(f"{data_dir(folder)}/checkout_lines.parquet"))
    expected = customers.customer_profile(batch)
    got = profile.read_customer_profile(spark, table)
    assert got.columns == expected.columns
    assert_same_rows(spark_rows(got), spark_rows(expected), folder)
    # One customer buys again: the batch writes that customer's rows alone, and replaying it changes nothing.
    batches = lambda kind: [int(name.split("=")[1]) for name in os.listdir(f"{table}/{kind}") if name.startswith("batch=")]
    last = max(batches("log"))
    assert last > 0
    landed = spark.read.parquet(f"{data_dir(folder)}/checkout_lines.parquet")
    known = landed.where("customer_id is not null").limit(1).select("customer_id").first().customer_id
    one = landed.where(F.col("customer_id") == known)
    for _ in range(2):
        profile.merge_batch(one, table, last + 1)
        replayed = spark_rows(profile.read_customer_profile(spark, table))
    twice = spark_rows(customers.customer_profile(batch.unionByName(cleaning.clean_sales(one))))
    assert_same_rows(replayed, twice, folder)
    written = spark.read.parquet(f"{table}/changes/batch={last + 1}")
    assert written.count() == cleaning.clean_sales(one).select("major_name").distinct().count()
    # Folding all changes into a full table, and replaying that, gives the same profile as well.
    nothing = one.where("false")
    for _ in range(2):
        profile.merge_batch(nothing, table, last + 2, min_folded=0)
        assert last + 2 in batches("full")
        assert_same_rows(spark_rows(profile.read_customer_profile(spark, table)), twice, folder)


def test_till_ingest_stream(spark, scratch_dir):
    source = f"{data_dir('odd')}/till_exports.parquet"
    table = pq.read_table(source)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    file_ids = sorted(set(table.column("file_id").to_pylist()))
    half = len(file_ids) // 2 or 1
    groups = [file_ids[:half], file_ids[half:]]
    lines, quarantine, ck = (os.path.join(scratch_dir, d) for d in ("lines", "quarantine", "ck"))

    def run():
        stream = common.file_stream(spark, landing, till.TILL_EXPORT_SCHEMA, max_files_per_trigger=1)
        common.run_to_end(till.start_till_ingest(stream, lines, quarantine, ck))

    for g, ids in enumerate(groups):
        if not ids:
            continue
        part = table.filter(pc.is_in(table.column("file_id"), value_set=pa.array(ids)))
        pq.write_table(part, os.path.join(landing, f"exports-{g}.parquet"))
        run()
    expected = parse_till_exports(spark.read.parquet(source))
    assert_same_rows(spark_rows(till.read_batches(spark, lines)), spark_rows(expected.lines), "lines")
    assert_same_rows(spark_rows(till.read_batches(spark, quarantine)), spark_rows(expected.quarantine), "quarantine")


def test_stream_job_rerun_is_unchanged(spark):
    first = spark_rows(streams.stream_monthly_revenue(spark, data_dir("sf0.001")))
    again = spark_rows(streams.stream_monthly_revenue(spark, data_dir("sf0.001")))
    assert_same_rows(again, first, "rerun")


def test_streamed_jobs_read_a_table_of_part_files(spark, scratch_dir):
    source = spark.read.parquet(f"{data_dir('sf0.001')}/checkout_lines.parquet")
    source.repartition(3).write.parquet(f"{scratch_dir}/parts/checkout_lines.parquet")
    expected = sorted(jobs.monthly_revenue(spark, data_dir("sf0.001")).collect())
    for folder in (f"{scratch_dir}/parts", data_dir("sf0.001")):
        assert sorted(streams.stream_monthly_revenue(spark, folder).select("sale_month", "revenue").collect()) == expected
