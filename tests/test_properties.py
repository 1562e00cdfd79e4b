"""Properties over generated dirty lines: counts add up, totals agree, partitioning does not matter."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, spark_rows
from tests.lines import frame, line
from tillsight.operators import cleaning, customers, revenue

# Made-up values, including the ones the cleaning rules act on: impossible
# and missing dates, missing quantities, zero prices and amounts, returns.
DATES = [20160131, 20160201, 20160229, 20161231, 20170101, 20170229, 20161301, 20160431, None]
QUANTITIES = [None, "-1", "0", "1", "2.500"]
AMOUNTS = [None, "-3.00", "0.00", "1.25", "10.00", "99.99"]
PRICES = [None, "-1.00", "0.00", "1.00", "5.00"]

LINES = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from(["A", "B", "C", None]),
        st.sampled_from(DATES),
        st.sampled_from(QUANTITIES),
        st.sampled_from(AMOUNTS),
        st.sampled_from(PRICES),
        st.sampled_from(["是", "否", None]),
    ),
    min_size=1,
    max_size=40,
)


def _real_date(ymd):
    try:
        return dt.datetime.strptime(str(ymd), "%Y%m%d").date() if ymd is not None else None
    except ValueError:
        return None


def _kept(rows):
    return [
        r
        for r in rows
        if _real_date(r[2]) is not None and r[3] is not None and r[5] != "0.00" and r[4] != "0.00"
    ]


def _total(rows, keep=lambda r: True):
    return sum((D(r[4]) for r in rows if r[4] is not None and keep(r)), D("0.00"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows=LINES)
def test_cleaning_and_totals(spark, rows):
    raw = frame(spark, [line(c, m, d, q, a, p, promo=f) for c, m, d, q, a, p, f in rows])
    sales = cleaning.clean_sales(raw)
    kept = _kept(rows)

    counts = {r.rule: r.n_rows for r in cleaning.cleaning_counts(raw).collect()}
    assert counts["input"] == len(rows)
    assert counts["kept"] == len(kept) == sales.count()
    assert counts["input"] == counts["kept"] + sum(v for k, v in counts.items() if k not in ("input", "kept"))

    total = _total(kept)
    assert sum((r.revenue for r in revenue.monthly_revenue(sales).collect()), D(0)) == total
    by_category = sum((r.revenue for r in revenue.monthly_major_category_revenue(sales).collect()), D(0))
    assert by_category == _total(kept, lambda r: r[1] is not None)
    by_customer = sum((r.total_spend for r in customers.customer_spend(sales).collect()), D(0))
    assert by_customer == _total(kept, lambda r: r[0] is not None)
    promo = revenue.promo_revenue_share(sales).collect()
    assert sum((r.promo_revenue for r in promo), D(0)) == _total(kept, lambda r: r[6] == "是")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows=LINES)
def test_profile_does_not_depend_on_partitioning(spark, rows):
    raw = frame(spark, [line(c, m, d, q, a, p, promo=f) for c, m, d, q, a, p, f in rows])
    one = customers.customer_profile(cleaning.clean_sales(raw.coalesce(1)))
    many = customers.customer_profile(cleaning.clean_sales(raw.repartition(5)))
    assert_same_rows(spark_rows(many), spark_rows(one), "profile")
    recency = {r.customer_id: r.visits for r in customers.customer_recency(cleaning.clean_sales(raw)).collect()}
    assert recency == {r.customer_id: r.visits for r in one.collect()}
