"""Promotion share, return rates, month-over-month change and recency on small tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.lines import frame, line
from tillsight.operators import cleaning, customers, revenue

# Made-up lines: a year boundary, a month with no lines of one category, a
# return, a null and an unknown promotion flag, a null customer and a line
# without an amount.
LINES = [
    line(1, "A", 20151201, 1, "10.00", "10.00", promo="是"),
    line(1, "A", 20151215, 1, "5.00", "5.00"),
    line(2, "B", 20151220, 1, "8.00", "8.00", promo=None),
    line(1, "A", 20160105, 2, "12.00", "6.00", promo="是"),
    line(2, "A", 20160106, -1, "-3.00", "3.00"),
    line(2, "A", 20160106, 1, None, "3.00", promo="是"),
    line(None, "B", 20160131, 1, "4.00", "4.00", promo="Y"),
    line(2, "B", 20160301, 1, "6.00", "6.00"),
    line(3, "A", 20160302, 1, "2.00", "0.00"),
]


@pytest.fixture()
def sales(spark):
    return cleaning.clean_sales(frame(spark, LINES))


def test_promo_revenue_share(sales):
    got = {r.sale_month: r for r in revenue.promo_revenue_share(sales).collect()}
    assert sorted(got) == [201512, 201601, 201603]
    dec = got[201512]
    assert (dec.lines, dec.promo_lines, dec.revenue, dec.promo_revenue) == (3, 1, D("23.00"), D("10.00"))
    assert dec.promo_share == pytest.approx(10 / 23)
    jan = got[201601]
    # The promoted line without an amount counts as a line and adds nothing.
    assert (jan.lines, jan.promo_lines, jan.revenue, jan.promo_revenue) == (4, 2, D("13.00"), D("12.00"))
    assert jan.promo_share == pytest.approx(12 / 13)
    mar = got[201603]
    assert (mar.promo_lines, mar.promo_revenue, mar.promo_share) == (0, D("0.00"), 0.0)


def test_category_return_rate(sales):
    got = {(r.sale_month, r.major_name): r for r in revenue.category_return_rate(sales).collect()}
    jan_a = got[(201601, "A")]
    assert (jan_a.lines, jan_a.return_lines, jan_a.gross_sales, jan_a.returned_amount) == (3, 1, D("12.00"), D("3.00"))
    assert jan_a.line_return_rate == pytest.approx(1 / 3)
    assert jan_a.amount_return_rate == pytest.approx(0.25)
    jan_b = got[(201601, "B")]
    assert (jan_b.return_lines, jan_b.returned_amount, jan_b.amount_return_rate) == (0, D("0.00"), 0.0)
    assert len(got) == 5


def test_return_rate_is_null_without_positive_sales(spark):
    only_return = cleaning.clean_sales(frame(spark, [line(1, "A", 20160105, -1, "-2.00", "2.00")]))
    row = revenue.category_return_rate(only_return).first()
    assert (row.gross_sales, row.returned_amount, row.line_return_rate, row.amount_return_rate) == (
        D("0.00"),
        D("2.00"),
        1.0,
        None,
    )


def test_category_month_over_month(sales):
    got = {(r.major_name, r.sale_month): r for r in revenue.category_month_over_month(sales).collect()}
    jan_a = got[("A", 201601)]
    # January looks back across the year boundary to December.
    assert (jan_a.prev_month, jan_a.revenue, jan_a.prev_revenue, jan_a.change) == (201512, D("9.00"), D("15.00"), D("-6.00"))
    assert jan_a.change_ratio == pytest.approx(-0.4)
    # March follows a February without lines: nothing to compare with.
    mar_b = got[("B", 201603)]
    assert (mar_b.prev_month, mar_b.prev_revenue, mar_b.change, mar_b.change_ratio) == (201602, None, None, None)
    dec_a = got[("A", 201512)]
    assert (dec_a.prev_month, dec_a.prev_revenue) == (201511, None)
    assert len(got) == 5


def test_month_over_month_ratio_is_null_after_a_zero_month(spark):
    rows = [
        line(1, "A", 20160105, 1, "5.00", "5.00"),
        line(1, "A", 20160106, -1, "-5.00", "5.00"),
        line(1, "A", 20160201, 1, "7.00", "7.00"),
    ]
    sales = cleaning.clean_sales(frame(spark, rows))
    feb = revenue.category_month_over_month(sales).where("sale_month = 201602").first()
    assert (feb.prev_revenue, feb.change, feb.change_ratio) == (D("0.00"), D("7.00"), None)


def test_customer_recency(sales):
    got = {r.customer_id: r for r in customers.customer_recency(sales).collect()}
    assert sorted(got) == [1, 2]
    one = got[1]
    assert (one.first_visit, one.last_visit, one.visits, one.total_spend) == (
        dt.date(2015, 12, 1),
        dt.date(2016, 1, 5),
        3,
        D("27.00"),
    )
    # The data ends on 2016-03-01: the zero-price line of customer 3 is dropped.
    assert one.days_since_last_visit == 56
    two = got[2]
    assert (two.visits, two.total_spend, two.days_since_last_visit) == (3, D("11.00"), 0)


def test_month_over_month_skips_months_that_are_not_real(spark):
    # Made-up lines whose sale_month disagrees with the date: month 13 and month 0.
    rows = [
        line(1, "A", 20161201, 1, "5.00", "5.00"),
        line(1, "A", 20161202, 1, "3.00", "3.00"),
        line(1, "A", 20170102, 1, "4.00", "4.00"),
    ]
    months = [201612, 201613, 201701]
    rows = [r[:8] + (m,) + r[9:] for r, m in zip(rows, months)]
    sales = cleaning.clean_sales(frame(spark, rows))
    got = {r.sale_month: r for r in revenue.category_month_over_month(sales).collect()}
    assert (got[201613].prev_month, got[201613].prev_revenue) == (None, None)
    assert (got[201701].prev_month, got[201701].prev_revenue, got[201701].change) == (201612, D("5.00"), D("-1.00"))
