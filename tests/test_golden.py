"""Hand-checked results on small dirty tables built here."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.lines import frame, line
from tillsight.operators import cleaning, customers, quality, revenue

# The dirty lines: one row per cleaning or audit rule, values made up for the test.
DIRTY = [
    line(1, "A", 20150101, 2, "10.00", "5.00"),
    line(1, "B", 20150101, 3, "0.30", "0.10"),
    line(1, "A", 20150131, 1, "6.50", "8.30"),
    line(1, "A", 20150201, -1, "-5.00", "5.00"),
    line(2, "A", 20150229, 1, "9.00", "9.00"),
    line(2, "A", 20150301, None, "9.00", "9.00"),
    line(2, "B", 20150301, 1, "4.00", "0.00"),
    line(2, "B", 20150301, 1, "0.00", "4.00"),
    line(3, "B", 20150331, 0, "2.50", "2.50"),
    line(3, "A", 20150301, -1, "3.00", "3.00"),
    line(3, "A", 20150401, 1, None, "2.00"),
    line(None, "A", 20150101, 1, "7.00", "7.00"),
    line(4, None, 20150201, 1, "8.00", "8.00"),
    line(3, "B", 20150331, 1, "1.00", "-1.00"),
]


@pytest.fixture()
def dirty(spark):
    return frame(spark, DIRTY)


@pytest.fixture()
def sales(dirty):
    return cleaning.clean_sales(dirty)


def test_audit_listings(dirty):
    stage = quality.audit_stage(dirty)
    assert quality.nonpositive_quantity_lines(stage).count() == 3
    assert quality.nonpositive_amount_lines(stage).count() == 2
    assert quality.nonpositive_price_lines(stage).count() == 2
    assert quality.zero_amount_lines(stage).count() == 1
    assert quality.missing_quantity_lines(dirty).count() == 1


def test_cleaning_keeps_ten_and_flags_one_return(dirty, sales):
    assert sales.count() == 10
    assert sales.where("is_return = 1").count() == 1
    counts = {r.rule: r.n_rows for r in cleaning.cleaning_counts(dirty).collect()}
    assert counts == {"input": 14, "invalid_date": 1, "missing_quantity": 1, "zero_price": 1, "zero_amount": 1, "kept": 10}
    zero_qty = sales.where("quantity = 0").first()
    assert zero_qty.actual_price is None


def test_price_mismatch_rows(sales):
    got = sorted((r.customer_id, str(r.sale_date), str(r.amount)) for r in quality.price_mismatch_lines(sales).collect())
    assert got == sorted(
        [
            (1, "2015-01-31", "6.50"),
            (3, "2015-03-31", "2.50"),
            (3, "2015-03-01", "3.00"),
            (3, "2015-04-01", "None"),
            (3, "2015-03-31", "1.00"),
        ]
    )
    assert quality.price_mismatch_lines(sales, "0.005").count() == 5


def test_monthly_and_daily_reports(sales):
    monthly = {r.sale_month: r.revenue for r in revenue.monthly_revenue(sales).collect()}
    assert monthly == {201501: D("23.80"), 201502: D("3.00"), 201503: D("6.50"), 201504: D("0.00")}
    avg = {r.sale_day: r.avg_revenue for r in revenue.day_of_month_average(sales).collect()}
    assert avg[1] == D("5.82") and avg[31] == D("5.00")
    grid = {(r.sale_month, r.sale_day): r.revenue for r in revenue.daily_revenue_by_month(sales).collect()}
    assert grid[(201501, 1)] == 17 and grid[(201501, 31)] == 6 and grid[(201502, 1)] == 3
    assert grid[(201503, 1)] == 3 and grid[(201503, 31)] == 4 and grid[(201504, 1)] == 0
    assert grid[(201502, 31)] is None and len(grid) == 8
    excl = {r.sale_day: r.avg_revenue for r in revenue.day_of_month_average_excluding(sales).collect()}
    assert excl == {1: 7, 31: 5}
    weeks = {r.sale_week: r.revenue for r in revenue.weekly_revenue(sales).collect()}
    assert weeks[1] == 17 and weeks[5] == 10 and weeks[9] == 3 and weeks[14] == 4
    pivot = revenue.month_day_pivot(sales).where("sale_month = 201502").first()
    assert pivot.d01 == D("3.00") and pivot.d02 is None and len(pivot) == 32


def test_category_ranking_skips_null_names(sales):
    rows = [tuple(r) for r in revenue.major_category_ranking(sales).collect()]
    assert sorted(rows) == [(1, "A", D("21.50")), (2, "B", D("3.80"))]


def test_profile(sales):
    got = {r.customer_id: r for r in customers.customer_profile(sales).collect()}
    assert sorted(got) == [1, 3, 4]
    c1, c3, c4 = got[1], got[3], got[4]
    assert (c1.visits, c1.total_spend, c1.category_spend, c1.avg_ticket) == (3, D("11.80"), {"A": D("11.50"), "B": D("0.30")}, D("3.93"))
    assert (c3.visits, c3.total_spend, c3.category_spend, c3.avg_ticket) == (3, D("6.50"), {"A": D("3.00"), "B": D("3.50")}, D("2.17"))
    assert (c4.visits, c4.total_spend, c4.category_spend, c4.avg_ticket) == (1, D("8.00"), {"A": D("0.00"), "B": D("0.00")}, D("8.00"))
    merged = {r.customer_id: r for r in customers.merge_customer_tables(
        customers.customer_visits(sales), customers.customer_spend(sales), customers.customer_category_spend(sales)
    ).collect()}
    assert merged[4].category_spend is None and merged[4].visits == 1


# The whole purchase history of one customer, from a published example.
CUSTOMER_ZERO = [
    line(0, "蔬果", 20150101, "8.000", "4.00", "2.00"),
    line(0, "蔬果", 20150101, "0.830", "1.64", "1.98"),
    line(0, "熟食", 20150101, "4.000", "2.00", "0.50"),
    line(0, "蔬果", 20150101, "1.078", "3.41", "3.16"),
    line(0, "粮油", 20150425, "3.237", "13.60", "4.20"),
]


def test_customer_zero(spark):
    sales = cleaning.clean_sales(frame(spark, CUSTOMER_ZERO))
    rows = sales.orderBy("sale_date", "amount").collect()
    assert [r.sale_week for r in rows] == [1, 1, 1, 1, 17]
    assert [r.sale_day for r in rows] == [1, 1, 1, 1, 25]
    prices = sorted(round(r.actual_price, 6) for r in rows)
    assert prices == sorted([0.5, 1.975904, 0.5, 3.163265, 4.201421])
    p = customers.customer_profile(sales).first()
    assert (p.visits, p.total_spend, p.avg_ticket) == (2, D("24.65"), D("12.32"))
    assert p.category_spend == {"熟食": D("2.00"), "粮油": D("13.60"), "蔬果": D("9.05")}
    assert quality.price_mismatch_lines(sales).count() == 4
    assert quality.price_mismatch_lines(sales, "0.005").count() == 1


def test_dates(spark):
    rows = [line(1, "A", ymd, 1, "1.00", "1.00") for ymd in (20160229, 20170229, 20160431, 20151301, 2015011, 201501011, None, 20160101, 20170101)]
    got = {r.sale_ymd: r.sale_date for r in cleaning.parse_sale_date(frame(spark, rows)).collect()}
    assert got[20160229] == dt.date(2016, 2, 29)
    assert all(got[v] is None for v in (20170229, 20160431, 20151301, 2015011, 201501011, None))
    weeks = {r.sale_ymd: (r.iso_year, r.sale_week) for r in cleaning.add_sale_week(cleaning.drop_invalid_dates(frame(spark, rows))).collect()}
    assert weeks[20160101] == (2015, 53) and weeks[20170101] == (2016, 52)


def test_round_money_half_even(spark):
    rows = [line(1, "A", 20150101, 1, v, "1.00") for v in ("2.50", "3.50", "-2.50", "0.25")]
    got = {str(r.amount): (r.amount_r0, r.amount_r1) for r in cleaning.round_money(cleaning.clean_sales(frame(spark, rows))).collect()}
    assert got["2.50"][0] == 2 and got["3.50"][0] == 4 and got["-2.50"][0] == -2 and got["0.25"][1] == D("0.2")


def test_top_customers_ties_to_smaller_id(spark):
    profile = spark.createDataFrame(
        [(210, 52), (52, 51), (81, 47), (47, 45), (12, 45), (51, 38)], "customer_id bigint, visits bigint"
    )
    top = [tuple(r) for r in customers.top_customers(profile, "visits", 4).collect()]
    assert top == [(1, 210, 52), (2, 52, 51), (3, 81, 47), (4, 12, 45)]


def test_long_form_profile_equals_wide(spark, sales, monkeypatch):
    from tests.compare import assert_same_rows, spark_rows

    wide = spark_rows(customers.customer_profile(sales))
    wide_spend = spark_rows(customers.customer_category_spend(sales))
    monkeypatch.setattr(customers, "MAX_WIDE_CATEGORIES", 1)
    assert_same_rows(spark_rows(customers.customer_profile(sales)), wide, "profile")
    assert_same_rows(spark_rows(customers.customer_category_spend(sales)), wide_spend, "category spend")
