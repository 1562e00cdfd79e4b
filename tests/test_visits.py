"""Returns traced to purchases, shared baskets, cohorts and folded lines on small made-up tables."""

import datetime as dt
from collections import Counter
from itertools import combinations

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.lines import frame, line
from tillsight.operators import cleaning, quality, visits
from tillsight.plans import jobs

STORE_CARD = 1  # a card that many people use


def kept(spark, rows):
    return cleaning.kept_lines(frame(spark, rows))


def test_returns_find_the_latest_purchase_of_the_same_card(spark):
    bought = [line(STORE_CARD, "Food", 20160100 + d, 1, 2, 2) for d in range(1, 29)] * 3
    rows = bought + [
        line(STORE_CARD, "Food", 20160110, -1, -2, 2),  # the same day counts
        line(STORE_CARD, "Food", 20160301, -1, -2, 2),
        line(STORE_CARD, "Food", 20160301, -1, -2, 2),  # equal returns stay two rows
        line(STORE_CARD, "Food", 20151231, -1, -2, 2),  # before any purchase
        line(2, "Food", 20160301, -1, -2, 2),  # another customer's purchase
        line(None, "Food", 20160301, -1, -2, 2),
        line(3, "Food", 20160101, -1, 5, 5),  # a purchase, whatever the quantity
        line(3, "Food", 20160103, 1, -5, 5),
    ]
    found = visits.match_returns_to_purchases(kept(spark, rows))
    january = lambda d: dt.date(2016, 1, d)
    assert Counter((r.customer_id, r.purchase_date, r.days_since_purchase) for r in found.collect()) == {
        (STORE_CARD, january(10), 0): 1,
        (STORE_CARD, january(28), 33): 2,
        (STORE_CARD, None, None): 1,
        (2, None, None): 1,
        (None, None, None): 1,
        (3, january(1), 2): 1,
    }


def test_every_return_is_listed_once(spark):
    tables = data_dir("odd")
    assert jobs.match_returns_to_purchases(spark, tables).count() == jobs.return_lines(spark, tables).count()


def test_pairs_equal_counting_each_visit(spark):
    names = [f"c{i:02d}" for i in range(12)]
    baskets = [names] * 3 + [names[i % 5 : i % 5 + i % 4] for i in range(40)]
    rows = [line(i, "Food", 20160105, 1, 2, 2, minor_name=n) for i, b in enumerate(baskets) for n in b * 2]
    rows += [line(None, "Food", 20160105, 1, 2, 2, minor_name="c00"), line(7, None, 20160105, 1, 2, 2)]
    alone = Counter(n for b in baskets for n in set(b))
    both = Counter(p for b in baskets for p in combinations(sorted(set(b)), 2))
    total = sum(1 for b in baskets if b)
    expected = [(a, b, n, alone[a], alone[b], n * total / (alone[a] * alone[b])) for (a, b), n in both.items()]
    for large in (visits.LARGE_BASKET, 3):
        assert_same_rows(spark_rows(visits.categories_bought_together(kept(spark, rows), large)), expected)


def test_cohorts_start_full_and_cover_all_customers(spark):
    sales = jobs.sales_lines(spark, data_dir("odd"))
    rows = visits.cohort_retention(sales).collect()
    starts = [r for r in rows if r.months_since == 0]
    assert all(r.customers == r.cohort_size and r.retention == 1 for r in starts)
    assert sum(r.cohort_size for r in starts) == jobs.distinct_customers(spark, data_dir("odd")).first()[0]
    assert_same_rows(rows, visits.cohort_retention(sales.union(sales)).collect(), "repeated lines")


def test_standard_lines_are_complete_and_stay_as_they_are(spark):
    tables = data_dir("odd")
    once = jobs.standardise_sales_lines(spark, tables)
    assert once.selectExpr("sum(copies)").first()[0] == jobs.raw_lines(spark, tables).count()
    again = quality.standardise_sales_lines(once.drop("copies"), spark.read.parquet(f"{tables}/product_catalog.parquet"))
    assert again.where("copies != 1").count() == 0
    assert_same_rows(spark_rows(again.drop("copies")), spark_rows(once.drop("copies")))


def test_only_repeated_lines_are_shuffled_whole(spark, scratch_dir):
    # Made up: three equal lines, and two that differ from each other in one null.
    rows = [line(1, "A", 20160105, 1, 2, 2)] * 3 + [line(2, "A", 20160105, 1, 2, 2), line(2, None, 20160105, 1, 2, 2)]
    catalog = spark.read.parquet(f"{data_dir('odd')}/product_catalog.parquet").where("false")
    kept = []

    def keep(df, name):
        kept.append(df.persist())
        return kept[-1]

    few = quality.standardise_sales_lines(frame(spark, rows), catalog, keep=keep)
    assert kept[0].count() == 1
    assert sorted(r.copies for r in few.collect()) == [1, 1, 3]
    all_whole = quality.standardise_sales_lines(frame(spark, rows), catalog, broadcast_max_repeats=0)
    assert_same_rows(spark_rows(few), spark_rows(all_whole))
