"""Causes of revenue changes and reactions to price, on small made-up lines and the odd tables."""

from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.lines import frame, line
from tillsight.operators import cleaning, drivers
from tillsight.plans import jobs


def kept(spark, rows):
    return cleaning.kept_lines(frame(spark, rows))


def test_effects_of_units_prices_and_range(spark):
    rows = [
        line(1, "Food", 20161205, 10, 20, 2),
        line(1, "Food", 20170105, 15, 45, 3),  # five more at 2, and 1 more for each of 15
        line(1, "Toys", 20161231, 1, 8, 8),  # sold in the first month only
        line(1, None, 20170301, 1, 8, 8),  # makes March the last month
    ]
    found = {(r.month, r.major_name): r[2:] for r in drivers.revenue_change_drivers(kept(spark, rows)).collect()}
    assert found == {
        (201701, "Food"): (45, 20, 10, 15, 0),
        (201701, "Toys"): (0, 8, 0, 0, -8),
        (201702, "Food"): (0, 45, 0, 0, -45),
    }


def test_effects_add_up_to_the_change(spark):
    rows = jobs.revenue_change_drivers(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r.units_effect + r.price_effect + r.range_effect == pytest.approx(float(r.revenue - r.previous_revenue), abs=1e-5)


def test_units_that_halve_when_the_price_doubles(spark):
    weeks = [(20160104, 8, 1), (20160111, 4, 2), (20160118, 2, 4), (20160125, 0, 4)]
    rows = [line(1, "Food", day, units, units * price, price) for day, units, price in weeks]
    rows += [line(1, "Toys", 20160104, 3, 9, 3), line(1, "Toys", 20160111, 5, 15, 3)]  # one price only
    assert_same_rows(spark_rows(drivers.price_response(kept(spark, rows))), [("Food minor", -1.0, 3), ("Toys minor", None, 2)])


def test_the_unit_of_money_does_not_change_reactions_to_price(spark):
    lines = jobs.product_lines(spark, data_dir("odd"))
    dearer = lines.withColumn("amount", (lines["amount"] * Decimal(10)).cast("decimal(18,2)"))
    assert_same_rows(spark_rows(drivers.price_response(dearer)), spark_rows(drivers.price_response(lines)))


def test_completeness_does_not_depend_on_the_time_zone(spark):
    lines = jobs.product_lines(spark, data_dir("odd"))
    here = spark_rows(drivers.revenue_completeness(lines))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_same_rows(spark_rows(drivers.revenue_completeness(jobs.product_lines(spark, data_dir("odd")))), here)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
