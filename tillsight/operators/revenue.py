"""Revenue reports over cleaned sales lines.

Revenue is always the net sum of ``amount``: returns reduce it, null amounts
are skipped and a group whose amounts are all null sums to 0. Each report is a
single hash aggregate, so Spark sums partially inside every scan task and
shuffles one row per key and task instead of the lines themselves; a hot key
such as one busy day or one big category never lands whole in a single task.

Rankings are total orders: larger revenue first, ties to the smaller name in
Unicode code point order, which is Spark's binary string order. Top-n lists use
``orderBy().limit()`` (a per-task top-n merged once) or, per month, a
``row_number`` window that Spark limits inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import iso_week_year
from tillsight.functions.money import exact_mean, net_revenue
from tillsight.schema import MONEY, WHOLE_MONEY

DAYS = list(range(1, 32))


#: What the revenue reports group by; dates and categories do not grow with the number of lines.
SUMMARY_KEYS = ["sale_month", "sale_date", "sale_week", "sale_day", "product_type", "major_name", "mid_name", "minor_name"]


def revenue_summary(sales: DataFrame) -> DataFrame:
    """The lines summed to one row per day and category, with the net revenue as ``amount``.

    Every report of this module that sums revenue gives the same result on the
    summary as on the lines, so several reports need one scan of the lines.
    """
    return sales.groupBy(*SUMMARY_KEYS).agg(net_revenue().alias("amount"))


def month_lines(sales: DataFrame, month: int = 201602) -> DataFrame:
    """One month's sales lines; a filter that reaches partition pruning or the scan."""
    return sales.where(F.col("sale_month") == F.lit(month))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per sale_month."""
    return sales.groupBy("sale_month").agg(net_revenue().alias("revenue"))


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per (sale_month, sale_day) that has at least one line."""
    return sales.groupBy("sale_month", "sale_day").agg(net_revenue().alias("revenue"))


def _day_column(day: int) -> str:
    return f"d{day:02d}"


def month_day_pivot(sales: DataFrame) -> DataFrame:
    """Month by day-of-month matrix of daily revenue, null where nothing sold.

    The day values are given, so the pivot needs no extra job to find them,
    and all 31 columns exist whatever the data holds.
    """
    grid = (
        daily_revenue(sales)
        .groupBy("sale_month")
        .pivot("sale_day", DAYS)
        .agg(F.first("revenue"))
    )
    return grid.select(
        "sale_month",
        *[F.col(f"`{d}`").cast(MONEY).alias(_day_column(d)) for d in DAYS],
    )


def _day_means(daily: DataFrame, places: int) -> DataFrame:
    """Mean daily revenue per sale_day over the months that sold on it."""
    stats = daily.groupBy("sale_day").agg(
        F.sum("revenue").alias("total"), F.count("revenue").alias("n")
    )
    return stats.select(
        "sale_day",
        exact_mean(F.col("total"), F.col("n"), scale=2, places=places)
        .cast(f"decimal(24,{places})")
        .alias("avg_revenue"),
    )


def day_of_month_average(sales: DataFrame) -> DataFrame:
    """For each day of month, the mean daily revenue over months that sold on it."""
    return _day_means(daily_revenue(sales), places=2)


def daily_revenue_by_month(sales: DataFrame) -> DataFrame:
    """One daily series per month on a shared day axis, rounded to whole units.

    The axis is every day of month that occurs in any line; a month without
    sales on one of them gets a null. The grid is built by pivoting each month
    to its 31 days and stacking it back, so no month-by-day cross join is needed.
    """
    grid = daily_revenue(sales).groupBy("sale_month").pivot("sale_day", DAYS).agg(F.first("revenue"))
    cells = grid.select(
        "sale_month",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("sale_day"), F.col(f"`{d}`").alias("revenue"))
                    for d in DAYS
                ]
            )
        ),
    )
    on_axis = cells.withColumn("_sold", F.count("revenue").over(Window.partitionBy("sale_day")))
    return on_axis.where(F.col("_sold") > 0).select(
        "sale_month",
        "sale_day",
        F.bround("revenue", 0).cast(WHOLE_MONEY).alias("revenue"),
    )


def day_of_month_average_excluding(sales: DataFrame, months: Iterable[int] | None = None) -> DataFrame:
    """Mean daily revenue per day of month without the holiday months.

    ``months`` lists sale_month values to leave out; by default every
    February is left out. Rounded half to even to whole units.
    """
    daily = daily_revenue(sales)
    if months is None:
        keep = F.col("sale_month") % 100 != 2
    else:
        keep = ~F.col("sale_month").isin(list(months))
    return _day_means(daily.where(keep), places=0)


def weekly_revenue(sales: DataFrame, by_year: bool = True) -> DataFrame:
    """Net revenue per ISO week, rounded to whole units, in week order.

    With ``by_year`` the key is (ISO week-numbering year, week), so the first
    days of a January may belong to the previous year's last week. Without it,
    equal week numbers of different years merge and ``iso_year`` is null.
    """
    if by_year:
        keyed = sales.withColumn("iso_year", iso_week_year("sale_date"))
    else:
        keyed = sales.withColumn("iso_year", F.lit(None).cast("int"))
    return (
        keyed.groupBy("iso_year", "sale_week")
        .agg(F.bround(net_revenue(), 0).cast(WHOLE_MONEY).alias("revenue"))
        .orderBy("iso_year", "sale_week")
    )


def product_type_share(sales: DataFrame) -> DataFrame:
    """Revenue per product type and its share of the revenue of all types.

    The total is a window over the handful of aggregated type rows, not over lines.
    """
    by_type = (
        sales.where(F.col("product_type").isNotNull())
        .groupBy("product_type")
        .agg(net_revenue().alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return by_type.select(
        "product_type",
        "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


def category_revenue(sales: DataFrame, level: str) -> DataFrame:
    """Net revenue per category name at ``level``; names compared exactly."""
    return (
        sales.where(F.col(level).isNotNull())
        .groupBy(level)
        .agg(net_revenue().alias("revenue"))
    )


def rank_by_value(df: DataFrame, value: str, name: str, n: int | None = None, by: Iterable[str] = ()) -> DataFrame:
    """Add ``rank`` (1 = largest ``value``, ties to the smaller ``name``).

    With ``n`` only ranks 1..n are kept. Without grouping the input is a small
    aggregate, so the top-n runs as Spark's per-task take-ordered merge; with
    grouping ``by``, a row_number window that Spark trims inside each task.
    """
    by = list(by)
    order = [F.col(value).desc(), F.col(name).asc()]
    if by:
        ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        if n is not None:
            ranked = ranked.where(F.col("rank") <= n)
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def category_ranking(sales: DataFrame, level: str, n: int | None = None) -> DataFrame:
    ranked = rank_by_value(category_revenue(sales, level), "revenue", level, n)
    return ranked.select("rank", level, "revenue")


def major_category_ranking(sales: DataFrame) -> DataFrame:
    """All major categories ranked by net revenue."""
    return category_ranking(sales, "major_name")


def top_mid_categories(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n mid categories with the most net revenue, grouped by name alone."""
    return category_ranking(sales, "mid_name", n)


def top_minor_categories(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n minor categories with the most net revenue, grouped by name alone."""
    return category_ranking(sales, "minor_name", n)


def top_minor_categories_by_month(sales: DataFrame, n: int = 10) -> DataFrame:
    """Each month's n minor categories with the most net revenue."""
    per_month = (
        sales.where(F.col("minor_name").isNotNull())
        .groupBy("sale_month", "minor_name")
        .agg(net_revenue().alias("revenue"))
    )
    ranked = rank_by_value(per_month, "revenue", "minor_name", n, by=["sale_month"])
    return ranked.select("sale_month", "rank", "minor_name", "revenue")


def monthly_major_category_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue of every (month, major category) pair that has lines."""
    return (
        sales.where(F.col("major_name").isNotNull())
        .groupBy("sale_month", "major_name")
        .agg(net_revenue().alias("revenue"))
    )


# The till's promotion flag: 是 (on promotion); 否 marks a regular sale.
PROMO_YES = "是"


def _share(part: Column, whole: Column) -> Column:
    """part / whole as a double; null when the whole is 0 or null."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def promo_revenue_share(sales: DataFrame) -> DataFrame:
    """Per month: lines and net revenue in all and on promotion, and the promotion share.

    A line counts as on promotion only when its flag is 是; a missing or other
    flag counts as a regular sale. Both sums come from one aggregate.
    """
    on_promo = F.col("promo") == F.lit(PROMO_YES)
    per_month = sales.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(on_promo, F.lit(1))).alias("promo_lines"),
        net_revenue().alias("revenue"),
        net_revenue(F.when(on_promo, F.col("amount"))).alias("promo_revenue"),
    )
    return per_month.select(
        "sale_month",
        "lines",
        "promo_lines",
        "revenue",
        "promo_revenue",
        _share(F.col("promo_revenue"), F.col("revenue")).alias("promo_share"),
    )


def category_return_rate(sales: DataFrame) -> DataFrame:
    """Per (month, major category): how much of what sold came back.

    ``gross_sales`` sums the positive amounts, ``returned_amount`` the negated
    negative ones; the rates are returned lines over lines and returned amount
    over gross sales (null when nothing positive sold). Lines without an
    amount count as lines only.
    """
    returned = F.col("amount") < 0
    per_group = (
        sales.where(F.col("major_name").isNotNull())
        .groupBy("sale_month", "major_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(returned, F.lit(1))).alias("return_lines"),
            net_revenue(F.when(F.col("amount") > 0, F.col("amount"))).alias("gross_sales"),
            net_revenue(F.when(returned, -F.col("amount"))).alias("returned_amount"),
        )
    )
    return per_group.select(
        "sale_month",
        "major_name",
        "lines",
        "return_lines",
        "gross_sales",
        "returned_amount",
        _share(F.col("return_lines"), F.col("lines")).alias("line_return_rate"),
        _share(F.col("returned_amount"), F.col("gross_sales")).alias("amount_return_rate"),
    )


def month_index(month: Column) -> Column:
    """Months since year 0 of a yyyymm value; null when it names no real month."""
    mm = month % 100
    return F.when(mm.between(1, 12), (month / 100).cast("int") * 12 + mm - 1)


def previous_month(month: Column) -> Column:
    """The calendar month before a yyyymm value (201601 -> 201512); null for no real month."""
    return F.when(month_index(month).isNotNull(), F.when(month % 100 == 1, month - 89).otherwise(month - 1)).cast(
        "int"
    )


def category_month_over_month(sales: DataFrame) -> DataFrame:
    """Each major category's monthly net revenue against its previous calendar month.

    ``prev_revenue`` is null when the category sold nothing in the month
    before (or that month is outside the data, or the row's month is not a
    real month), and so are ``change`` and ``change_ratio``; the ratio is
    also null when the previous revenue is 0. The previous month is found
    with a ``lag`` over each category's months: the window runs over the
    (month, category) aggregate, one row per category and month, so the
    lines are scanned once and only that aggregate moves again.
    """
    monthly = monthly_major_category_revenue(sales).withColumn("_mi", month_index(F.col("sale_month")))
    w = Window.partitionBy("major_name").orderBy("_mi")
    follows = F.lag("_mi").over(w) == F.col("_mi") - 1
    prev = monthly.select(
        "major_name",
        "sale_month",
        "revenue",
        previous_month(F.col("sale_month")).alias("prev_month"),
        F.when(follows, F.lag("revenue").over(w)).alias("prev_revenue"),
    )
    change = (F.col("revenue") - F.col("prev_revenue")).cast(MONEY)
    return prev.select(
        "major_name",
        "sale_month",
        "revenue",
        "prev_month",
        "prev_revenue",
        change.alias("change"),
        _share(change, F.col("prev_revenue")).alias("change_ratio"),
    )


def holiday_category_uplift(sales: DataFrame, months: Iterable[int] = (2,)) -> DataFrame:
    """Each minor category's daily revenue in the holiday months against the other months.

    ``months`` are calendar months (1 to 12) of any year. Revenue is divided by
    the days on which the store sold anything in those months, so a category
    that sold on few of them does not look busier. A category without lines in
    one of the two seasons has 0 there; ``uplift`` is null unless its normal
    revenue is above 0.
    """
    holiday = F.coalesce((F.col("sale_month") % 100).isin(*months), F.lit(False))
    days = sales.agg(
        F.struct(
            F.count_distinct(F.when(holiday, F.col("sale_date"))).alias("holiday"),
            F.count_distinct(F.when(~holiday, F.col("sale_date"))).alias("normal"),
        )
    ).scalar()
    per_name = (
        sales.where(F.col("minor_name").isNotNull())
        .groupBy("minor_name")
        .agg(
            net_revenue(F.when(holiday, F.col("amount"))).alias("holiday"),
            net_revenue(F.when(~holiday, F.col("amount"))).alias("normal"),
        )
    )
    daily = per_name.select("minor_name", *[_share(F.col(c), days[c]).alias(f"{c}_daily") for c in ("holiday", "normal")])
    uplift = F.when(F.col("normal_daily") > 0, F.col("holiday_daily") / F.col("normal_daily"))
    return daily.withColumn("uplift", uplift)


def approx_distinct_customers_by_month(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month.

    Sketches merge across tasks in place of a shuffle of customer ids, so the
    cost does not grow with the number of customers. The default relative
    standard deviation of 1% keeps estimates well within 5% of the exact count.
    """
    return sales.groupBy("sale_month").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("bigint").alias("customers")
    )
