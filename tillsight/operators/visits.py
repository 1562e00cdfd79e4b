"""What customers do across visits: returns, repeat months and shared baskets.

The inputs are kept lines with their product codes (``cleaning.kept_lines``).
Each report first shrinks the lines to the few distinct values it needs inside
every scan task, so a store card that holds much of the table reaches the
shuffles as a short list of dates, months or baskets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.customers import with_customer
from tillsight.operators.revenue import month_index

#: Baskets with more categories are spread over tasks before their pairs are made.
LARGE_BASKET = 500


def match_returns_to_purchases(lines: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest purchase of the product up to that day.

    Purchases are gathered as one short list of dates for each customer and
    product, which joins by plain equality; the latest date that fits is picked
    from the list. Equal returns travel as one row with a count. Returns
    without a customer cannot be matched and skip the join.
    """
    key = ["customer_id", "product_code"]
    own = [*key, "sale_date", "quantity", "amount"]
    returns = lines.where(F.col("amount") < 0).groupBy(*own).agg(F.count(F.lit(1)).alias("copies"))
    purchases = (
        with_customer(lines).where(F.col("amount") > 0).groupBy(*key).agg(F.collect_set("sale_date").alias("purchase_dates"))
    )
    matched = returns.where(F.col("customer_id").isNotNull()).join(purchases, key, "left")
    nobody = returns.where(F.col("customer_id").isNull()).withColumn("purchase_dates", F.lit(None).cast("array<date>"))
    latest = F.array_max(F.filter("purchase_dates", lambda d: d <= F.col("sale_date")))
    found = matched.unionByName(nobody).select(*own, latest.alias("purchase_date"), "copies")
    return found.select(
        *own,
        "purchase_date",
        F.datediff("sale_date", "purchase_date").alias("days_since_purchase"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def _yyyymm(month: Column) -> Column:
    return (F.floor(month / 12) * 100 + month % 12 + 1).cast("int")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """For customers by the month of their first line: how many have lines in each month after it.

    Months are those of the sale date. A customer is reduced to the set of
    months they have lines in, which is all that is shuffled.
    """
    month = month_index(F.year("sale_date") * 100 + F.month("sale_date"))
    months = with_customer(sales).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("since")).agg(F.count(F.lit(1)).alias("customers"))
    # Everyone has lines in the first month, so its count is the size of the cohort.
    per_cohort = counts.groupBy("cohort").agg(
        F.max(F.when(F.col("since") == 0, F.col("customers"))).alias("cohort_size"),
        F.collect_list(F.struct("since", "customers")).alias("months"),
    )
    return per_cohort.select("cohort", "cohort_size", F.inline("months")).select(
        _yyyymm(F.col("cohort")).alias("cohort_month"),
        F.col("since").cast("int").alias("months_since"),
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def categories_bought_together(sales: DataFrame, large: int = LARGE_BASKET) -> DataFrame:
    """Pairs of minor categories on one visit (customer and date), with their lift.

    Visits with the same categories are counted first and make their pairs
    once. Each name of a basket is paired with those after it; baskets of more
    than ``large`` names are spread over tasks by name before that. Lift is the
    number of shared visits against what independent categories would have.
    """
    baskets = (
        with_customer(sales)
        .where(F.col("minor_name").isNotNull())
        .groupBy("customer_id", "sale_date")
        .agg(F.array_sort(F.collect_set("minor_name")).alias("names"))
        .groupBy("names")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    placed = lambda some: some.select("names", "visits", F.posexplode("names").alias("place", "minor_a"))
    size = F.size("names")
    rows = placed(baskets.where(size <= large)).union(placed(baskets.where(size > large)).repartition("names", "minor_a"))
    # A name with itself counts its own visits.
    others = F.explode(F.slice("names", F.col("place") + 1, size))
    pairs = rows.select("minor_a", others.alias("minor_b"), "visits").groupBy("minor_a", "minor_b").agg(F.sum("visits").alias("visits_both"))
    alone = lambda name: pairs.where("minor_a = minor_b").select(F.col("minor_a").alias(f"minor_{name}"), F.col("visits_both").alias(f"visits_{name}"))
    all_visits = baskets.agg(F.sum("visits")).scalar()
    lift = F.col("visits_both").cast("double") * all_visits / (F.col("visits_a").cast("double") * F.col("visits_b"))
    joined = pairs.where("minor_a != minor_b").join(alone("a"), "minor_a").join(alone("b"), "minor_b")
    return joined.select("minor_a", "minor_b", "visits_both", "visits_a", "visits_b", lift.alias("lift"))
