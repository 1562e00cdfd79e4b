"""Forecasts against a plain guess, and on tables with little to learn from."""

import datetime as dt
import math

import pytest

from tests.conftest import data_dir
from tests.lines import frame, line
from tillsight.operators import cleaning, forecasts
from tillsight.plans import jobs, storage


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_forecasts_beat_the_mean_of_the_last_four_weeks(spark, folder):
    tables = data_dir(folder)
    rows = jobs.forecast_category_revenue(spark, tables).collect()
    sales = jobs.sales_lines(spark, tables)
    last = sales.selectExpr("max(sale_date)").first()[0]
    cutoff = last - dt.timedelta(days=28)
    daily = {(r.minor_name, r.sale_date): r.cents / 100 for r in forecasts.daily_category_revenue(sales).collect()}
    names = {n for n, d in daily if d <= cutoff}
    assert len(rows) == 28 * len(names) and {r.minor_name for r in rows} == names
    assert all(float(r.actual) == daily.get((r.minor_name, r.sale_date), 0) and math.isfinite(r.forecast) for r in rows)
    guess = {n: sum(daily.get((n, cutoff - dt.timedelta(days=d)), 0) for d in range(28)) / 28 for n in names}
    error = sum((r.forecast - float(r.actual)) ** 2 for r in rows)
    assert error <= sum((guess[r.minor_name] - float(r.actual)) ** 2 for r in rows)
    ahead = spark.read.parquet(storage.job_output(spark, tables, "category_forecast"))
    assert ahead.selectExpr("min(sale_date)", "max(sale_date)").first() == (last + dt.timedelta(days=1), last + dt.timedelta(days=28))


def test_a_steady_weekly_pattern_is_found(spark):
    days = [dt.date(2016, 1, 4) + dt.timedelta(days=i) for i in range(280)]
    rows = [line(1, "Food", int(f"{d:%Y%m%d}"), 1, 90 if d.weekday() == 5 else 10, 10) for d in days]
    daily = forecasts.daily_category_revenue(cleaning.clean_sales(frame(spark, rows)))
    found = forecasts.forecast_category_revenue(daily, days[-1], days[0]).collect()
    assert all(abs(r.forecast - (90 if r.sale_date.weekday() == 5 else 10)) < 0.01 for r in found)


def test_short_and_empty_histories(spark, scratch_dir):
    rows = [line(1, "Food", 20160105, 1, 7, 7), line(1, "Toys", 20160105, 1, None, 7)]
    daily = forecasts.daily_category_revenue(cleaning.clean_sales(frame(spark, rows)))
    day = dt.date(2016, 1, 5)
    found = {r.minor_name: r.forecast for r in forecasts.forecast_category_revenue(daily, day, day).where("dayofweek(sale_date) = 3").collect()}
    assert found == {"Food minor": 7.0, "Toys minor": 0.0}
    assert forecasts.forecast_category_revenue(daily, day - dt.timedelta(days=1), day).count() == 0
    frame(spark, []).write.parquet(f"{scratch_dir}/checkout_lines.parquet")
    assert jobs.forecast_category_revenue(spark, scratch_dir).count() == 0
