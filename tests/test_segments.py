"""k-means segments are fixed points; summaries and labels follow from them."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillsight.operators import cleaning, customers, revenue
from tillsight.plans import jobs


@pytest.fixture(scope="module")
def segmented(spark):
    return jobs.segmented_profile(spark, data_dir("sf0.01")).cache()


def test_approx_distinct_within_five_percent(spark):
    sales = cleaning.clean_sales(spark.read.parquet(f"{data_dir('sf0.01')}/checkout_lines.parquet"))
    approx = {r.sale_month: r.customers for r in revenue.approx_distinct_customers_by_month(sales).collect()}
    exact = {
        r.sale_month: r.n
        for r in sales.groupBy("sale_month").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def _points(spark, xs, labels):
    rows = [(1000 + i, [float(v) for v in x], c) for i, (x, c) in enumerate(zip(xs, labels))]
    return spark.createDataFrame(rows, "customer_id long, p array<double>, cluster int").repartition(5)
