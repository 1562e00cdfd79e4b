"""Customer measures and the customer profile.

The profile is one row per customer: visits (distinct purchase dates), net
total spend, spend in every major category (a map holding every category,
0 where the customer bought none) and average ticket (spend per visit).

It is computed in two aggregates instead of three separate passes joined back
together. The first groups lines by (customer, date) and sums spend per
category inside each scan task; the second groups those day rows by customer.
The first key spreads even a shared store card that holds a large share of all
lines over many tasks; by the second shuffle that card is down to one row per
day it was used.

The category list is a dimension (tens of names), so it is read once and the
per-category sums become conditional sums in the same aggregate. Past
``MAX_WIDE_CATEGORIES`` names the profile switches to a long form that groups
by (customer, category) and assembles the map per customer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import cents_to_money, exact_mean, net_revenue, sum_cents
from tillsight.schema import MONEY

MAX_WIDE_CATEGORIES = 512


def with_customer(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull())


def customer_lines(sales: DataFrame, customer_id: int = 6200000000000001) -> DataFrame:
    """One customer's whole history; null ids never match."""
    return sales.where(F.col("customer_id") == F.lit(customer_id))


def distinct_customers(sales: DataFrame) -> DataFrame:
    """Exact number of distinct customers among the lines."""
    return with_customer(sales).agg(F.count_distinct("customer_id").cast("bigint").alias("customers"))


def customer_line_counts(sales: DataFrame) -> DataFrame:
    """Lines per customer: the naive count that overstates visits."""
    return with_customer(sales).groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))


def customer_visits(sales: DataFrame) -> DataFrame:
    """Visits per customer = distinct purchase dates; a return-only day counts."""
    days = with_customer(sales).select("customer_id", "sale_date").distinct()
    return days.groupBy("customer_id").agg(F.count(F.lit(1)).alias("visits"))


def customer_spend(sales: DataFrame) -> DataFrame:
    """Net spend per customer."""
    return with_customer(sales).groupBy("customer_id").agg(net_revenue().alias("total_spend"))


def customer_recency(sales: DataFrame) -> DataFrame:
    """Per customer: first and last visit, visits, net spend and days since the last visit.

    Days are counted to the last sale date of all the lines, which reaches
    the per-customer rows as one scalar value (a scalar subquery, not a join).
    Lines are summed per (customer, date) first, so a shared card is spread
    over many tasks and arrives at the per-customer shuffle as one row a day.
    """
    lines = with_customer(sales)
    days = lines.groupBy("customer_id", "sale_date").agg(sum_cents("amount").alias("cents"))
    per_customer = days.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_visit"),
        F.max("sale_date").alias("last_visit"),
        F.count(F.lit(1)).alias("visits"),
        cents_to_money(F.coalesce(F.sum("cents"), F.lit(0))).alias("total_spend"),
    )
    end = sales.agg(F.max("sale_date")).scalar()
    return per_customer.select(
        "customer_id",
        "first_visit",
        "last_visit",
        "visits",
        "total_spend",
        F.datediff(end, F.col("last_visit")).alias("days_since_last_visit"),
    )


def major_categories(sales: DataFrame) -> list[str]:
    """Distinct non-null major category names, sorted by code point.

    A small dimension read once, so the per-category sums can be planned as
    columns of one aggregate. Names beyond ``MAX_WIDE_CATEGORIES`` + 1 are not
    read: there are then too many for such a plan, and the long form finds
    them all by itself.
    """
    names = sales.where(F.col("major_name").isNotNull()).select("major_name").distinct()
    rows = names.limit(MAX_WIDE_CATEGORIES + 1).collect()
    return sorted(r[0] for r in rows)


def _category_map(names: Sequence[str], values: Sequence[Column]) -> Column:
    if not names:
        return F.create_map().cast(f"map<string,{MONEY.simpleString()}>")
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*values))


def _category_spend_wide(lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Per-customer category sums as conditional sums, pre-summed per day."""
    day_cols = [
        sum_cents(F.when(F.col("major_name") == F.lit(c), F.col("amount"))).alias(f"c{i}")
        for i, c in enumerate(categories)
    ]
    days = lines.groupBy("customer_id", "sale_date").agg(*day_cols)
    per_customer = days.groupBy("customer_id").agg(
        *[cents_to_money(F.coalesce(F.sum(f"c{i}"), F.lit(0))).alias(f"c{i}") for i in range(len(categories))]
    )
    return per_customer.select(
        "customer_id",
        _category_map(categories, [F.col(f"c{i}") for i in range(len(categories))]).alias("category_spend"),
    )


def _fill_categories(spend: Column, keys: Column) -> Column:
    """A map holding every key of ``keys``, 0 where ``spend`` lacks it."""
    return F.map_from_arrays(
        keys,
        F.transform(keys, lambda k: F.coalesce(F.try_element_at(spend, k), F.lit(0).cast(MONEY))),
    )


def _category_spend_long(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Per-customer category maps for many categories, assembled in long form.

    ``categories`` is a one-row frame holding the sorted name array; it
    reaches every row as one scalar value, no larger than one output map.
    """
    pairs = lines.groupBy("customer_id", "major_name").agg(net_revenue().alias("spend"))
    maps = pairs.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("major_name", "spend"))).alias("m")
    )
    # The names arrive as one scalar value; a later projection fills the map,
    # since a higher-order function may not hold a subquery itself.
    named = maps.select("customer_id", "m", categories.select("names").scalar().alias("names"))
    return named.select("customer_id", _fill_categories(F.col("m"), F.col("names")).alias("category_spend"))


def _category_names_row(sales: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row holding ``names``, by default every major name in ``sales``."""
    if names is not None:
        return sales.sparkSession.createDataFrame([(names,)], "names array<string>")
    return (
        sales.where(F.col("major_name").isNotNull())
        .select("major_name")
        .distinct()
        .agg(F.array_sort(F.collect_list("major_name")).alias("names"))
    )


def customer_category_spend(sales: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """Spend per customer and major category, 0 for categories never bought.

    Lines without a customer or a major category are ignored; every map holds
    the same keys: ``categories``, by default every major name in ``sales``.
    """
    lines = with_customer(sales).where(F.col("major_name").isNotNull())
    if categories is None:
        names = major_categories(sales)
    else:
        names = sorted(set(categories))
    if len(names) <= MAX_WIDE_CATEGORIES:
        return _category_spend_wide(lines, names)
    return _category_spend_long(lines, _category_names_row(sales, None if categories is None else names))


def combine_columns(frames: Sequence[DataFrame], key: str = "customer_id") -> DataFrame:
    """Frames side by side on ``key`` (full outer), keeping the first of repeated columns."""
    seen = {key}
    out = None
    for frame in frames:
        fresh = [c for c in frame.columns if c not in seen]
        seen.update(fresh)
        part = frame.select(key, *fresh)
        out = part if out is None else out.join(part, key, "full")
    return out


def merge_customer_tables(visits: DataFrame, spend: DataFrame, categories: DataFrame) -> DataFrame:
    """Three-way full outer equi-join of the customer tables on customer_id."""
    return (
        visits.join(spend, "customer_id", "full")
        .join(categories, "customer_id", "full")
        .select("customer_id", "visits", "total_spend", "category_spend")
    )


def avg_ticket(total: Column, visits: Column) -> Column:
    """Spend per visit, exact, rounded half to even at 2 places (24.65 / 2 -> 12.32)."""
    return exact_mean(total, visits, scale=2, places=2).cast(MONEY)


def customer_ticket(sales: DataFrame) -> DataFrame:
    """Visits, total spend and average ticket per customer."""
    days = with_customer(sales).groupBy("customer_id", "sale_date").agg(sum_cents("amount").alias("day_total"))
    per_customer = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        cents_to_money(F.coalesce(F.sum("day_total"), F.lit(0))).alias("total_spend"),
    )
    return per_customer.withColumn("avg_ticket", avg_ticket(F.col("total_spend"), F.col("visits")))


def customer_profile(sales: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """One spending profile per customer (see the module docstring).

    Category keys are every major name among all lines, also those of lines
    without a customer; lines without a major name count only in total_spend.
    """
    names = major_categories(sales) if categories is None else sorted(set(categories))
    lines = with_customer(sales)
    if len(names) > MAX_WIDE_CATEGORIES:
        return _customer_profile_long(lines, _category_names_row(sales, None if categories is None else names))
    day_cols = [sum_cents("amount").alias("day_total")] + [
        sum_cents(F.when(F.col("major_name") == F.lit(c), F.col("amount"))).alias(f"c{i}")
        for i, c in enumerate(names)
    ]
    days = lines.groupBy("customer_id", "sale_date").agg(*day_cols)
    per_customer = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        cents_to_money(F.coalesce(F.sum("day_total"), F.lit(0))).alias("total_spend"),
        *[cents_to_money(F.coalesce(F.sum(f"c{i}"), F.lit(0))).alias(f"c{i}") for i in range(len(names))],
    )
    return per_customer.select(
        "customer_id",
        "visits",
        "total_spend",
        _category_map(names, [F.col(f"c{i}") for i in range(len(names))]).alias("category_spend"),
        avg_ticket(F.col("total_spend"), F.col("visits")).alias("avg_ticket"),
    )


def _customer_profile_long(lines: DataFrame, categories: DataFrame) -> DataFrame:
    ticket = customer_ticket(lines)
    spend = _category_spend_long(lines.where(F.col("major_name").isNotNull()), categories)
    joined = ticket.join(spend, "customer_id", "left")
    filled = joined.select("*", categories.select("names").scalar().alias("names"))
    empty = F.create_map().cast(f"map<string,{MONEY.simpleString()}>")
    return filled.select(
        "customer_id",
        "visits",
        "total_spend",
        _fill_categories(F.coalesce(F.col("category_spend"), empty), F.col("names")).alias("category_spend"),
        "avg_ticket",
    )


def top_customers(profile: DataFrame, measure: str, n: int = 10) -> DataFrame:
    """The n customers with the largest ``measure``; ties to the smaller id.

    A per-task top-n merged once; nothing but n rows per task is shuffled.
    """
    order = [F.col(measure).desc(), F.col("customer_id").asc()]
    top = profile.select("customer_id", measure).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        measure,
    )


def top_customers_by_visits(profile: DataFrame, n: int = 10) -> DataFrame:
    return top_customers(profile, "visits", n)


def top_customers_by_spend(profile: DataFrame, n: int = 10) -> DataFrame:
    return top_customers(profile, "total_spend", n)


def top_customers_by_ticket(profile: DataFrame, n: int = 10) -> DataFrame:
    return top_customers(profile, "avg_ticket", n)


def category_mix(profile: DataFrame, measure: str, n: int = 10) -> DataFrame:
    """Spend per major category summed over the top n customers by ``measure``.

    Every category of the profile appears, zeros included; rank 1 = most spend.
    """
    order = [F.col(measure).desc(), F.col("customer_id").asc()]
    top = profile.select("customer_id", measure, "category_spend").orderBy(*order).limit(n)
    entries = top.select(F.explode("category_spend").alias("major_name", "spend"))
    sums = entries.groupBy("major_name").agg(F.bround(F.sum("spend"), 2).cast(MONEY).alias("spend"))
    ranked = sums.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("major_name").asc())).cast("int"),
    )
    return ranked.select("rank", "major_name", "spend")


def category_mix_top_visits(profile: DataFrame, n: int = 10) -> DataFrame:
    return category_mix(profile, "visits", n)


def category_mix_top_spend(profile: DataFrame, n: int = 10) -> DataFrame:
    return category_mix(profile, "total_spend", n)


def category_mix_top_ticket(profile: DataFrame, n: int = 10) -> DataFrame:
    return category_mix(profile, "avg_ticket", n)
