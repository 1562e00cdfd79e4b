"""Why revenue moves: units, prices and range, reactions to price, and late lines.

The inputs are kept lines with their product codes and arrival times
(``cleaning.kept_lines``). Every report first sums the lines to one row per
product and month, product and week, or month and day of arrival, so only those
sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import net_revenue
from tillsight.schema import MONEY

#: Products whose (logarithmic) prices moved less than this in all tell nothing about reactions to price.
LEAST_PRICE_MOVES = 0.001


def _month() -> Column:
    """The calendar month of the sale date as yyyymm."""
    return F.year("sale_date") * 100 + F.month("sale_date")


def _next_month(month: Column) -> Column:
    return F.when(month % 100 == 12, month + 89).otherwise(month + 1)


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Each major category's revenue change from month to month, split into its causes.

    For a product sold in both months, more or fewer units count at the earlier
    month's price (``units_effect``) and the rest is ``price_effect``. All else,
    such as products that came or went, is ``range_effect``. The three add up
    to the change. A month's sums are dealt to that month and to the next one,
    where they are the previous sums, so no table is joined with itself.
    """
    months = lines.agg(F.struct(F.min(_month()).alias("first"), F.max(_month()).alias("last"))).scalar()
    sums = (
        lines.where(F.col("major_name").isNotNull())
        .groupBy("major_name", "product_code", _month().alias("month"))
        .agg(F.sum("quantity").alias("units"), net_revenue().alias("revenue"))
    )
    seen_in = lambda month, before: F.struct(month.alias("seen_in"), F.lit(before).alias("before"))
    seen = F.explode(F.array(seen_in(F.col("month"), False), seen_in(_next_month(F.col("month")), True)))
    dealt = sums.select("major_name", "product_code", "units", "revenue", seen.alias("at"))
    of = lambda name, before: F.coalesce(F.max(F.when(F.col("at.before") == before, F.col(name))), F.lit(0))
    products = dealt.groupBy("major_name", "product_code", F.col("at.seen_in").alias("month")).agg(
        of("units", False).cast("double").alias("q"),
        of("revenue", False).alias("r"),
        of("units", True).cast("double").alias("q0"),
        of("revenue", True).alias("r0"),
    )
    q, r, q0, r0 = F.col("q"), F.col("r").cast("double"), F.col("q0"), F.col("r0").cast("double")
    both = (q > 0) & (r > 0) & (q0 > 0) & (r0 > 0)
    total = lambda effect: F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 6)
    return (
        products.where((F.col("month") > months["first"]) & (F.col("month") <= months["last"]))
        .groupBy("month", "major_name")
        .agg(
            F.sum("r").cast(MONEY).alias("revenue"),
            F.sum("r0").cast(MONEY).alias("previous_revenue"),
            total(F.when(both, (q - q0) * r0 / q0)).alias("units_effect"),
            total(F.when(both, r - q * r0 / q0)).alias("price_effect"),
            total(F.when(~both, r - r0)).alias("range_effect"),
        )
    )


def price_response(lines: DataFrame) -> DataFrame:
    """How a minor category's unit sales react to price: per cent of units per cent of price.

    The elasticity is the slope of log units on log price over the weeks (from
    Monday) of all the category's products, each against its own mean, so dear
    and cheap products are not compared with each other. It is null where
    prices hardly moved. Weeks without positive units and revenue are left out.
    """
    key = ["minor_name", "product_code"]
    weeks = (
        lines.where(F.col("minor_name").isNotNull() & F.col("amount").isNotNull())
        .groupBy(*key, F.date_trunc("week", "sale_date").alias("week"))
        .agg(F.sum("quantity").cast("double").alias("units"), net_revenue().cast("double").alias("revenue"))
        .where("units > 0 and revenue > 0")
        .select(*key, F.ln("units").alias("units"), F.ln(F.col("revenue") / F.col("units")).alias("price"))
    )
    products = weeks.groupBy(*key).agg(
        F.count(F.lit(1)).alias("weeks"), F.covar_pop("price", "units").alias("together"), F.var_pop("price").alias("moves")
    )
    names = products.groupBy("minor_name").agg(
        F.sum(F.col("together") * F.col("weeks")).alias("together"),
        F.sum(F.col("moves") * F.col("weeks")).alias("moves"),
        F.sum("weeks").alias("product_weeks"),
    )
    slope = F.when(F.col("moves") >= LEAST_PRICE_MOVES, F.col("together") / F.col("moves"))
    return names.select("minor_name", F.round(slope, 6).alias("elasticity"), "product_weeks")


def revenue_completeness(lines: DataFrame) -> DataFrame:
    """How much of each month's revenue had arrived so many days after the month's end.

    Days are UTC dates of ``received_at``, whatever the session's time zone;
    lines that came before the month's end count as day 0. Late returns can
    bring ``completeness`` above 1; it is null for months without revenue.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    after = F.greatest(F.datediff(arrived, F.last_day("sale_date")), F.lit(0))
    days = lines.groupBy(_month().alias("month"), after.alias("days_after")).agg(net_revenue().alias("revenue"))
    month = Window.partitionBy("month")
    so_far = F.sum("revenue").over(month.orderBy("days_after")).cast(MONEY)
    whole = F.sum("revenue").over(month)
    share = F.when(whole != 0, so_far.cast("double") / whole.cast("double"))
    return days.select("month", "days_after", so_far.alias("revenue_so_far"), share.alias("completeness"))
