"""Daily revenue forecasts for each minor category.

A forecast is the category's recent level times how the store does on that day
of the week. Whether the last four weeks, the last quarter or the last year
tells its level best differs between categories, and so does whether the day
of the week matters. So each method is tried on earlier four-week windows that
it has not seen, and every category uses the one with the least squared error.

All of it is computed from sums per category and window. Only the days that a
category sold on are read, never a grid of all its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import cents_to_money, sum_cents

#: Days that a forecast covers.
HORIZON = 28
#: Days that a level may be the mean of.
LEVEL_DAYS = (28, 84, 364)
#: Earlier windows on which the methods are tried.
TRIALS = 8


def daily_category_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue in cents per minor category and day with lines; null amounts count as 0."""
    named = sales.where(F.col("minor_name").isNotNull())
    return named.groupBy("minor_name", "sale_date").agg(F.coalesce(sum_cents("amount"), F.lit(0)).alias("cents"))


def _levels(daily: DataFrame, cutoff: dt.date, first_day: dt.date) -> DataFrame:
    """Mean daily revenue before each trial's start: (minor_name, trial, level_28, ...). Trial 0 starts at the cutoff."""
    back = F.datediff(F.lit(cutoff), "sale_date")
    longest = max(LEVEL_DAYS)
    # A day counts for each start that is on it or up to a year after it.
    earliest = F.greatest(F.ceil((back - longest + 1) / HORIZON), F.lit(0)).cast("int")
    latest = F.least(F.floor(back / HORIZON), F.lit(TRIALS)).cast("int")
    seen = daily.where((back >= 0) & (earliest <= latest)).select(
        "minor_name", "cents", back.alias("back"), F.explode(F.sequence(earliest, latest)).alias("trial")
    )
    age = F.col("back") - F.col("trial") * HORIZON
    known_days = F.lit((cutoff - first_day).days + 1) - F.col("trial") * HORIZON
    means = [
        (F.coalesce(F.sum(F.when(age < n, F.col("cents"))), F.lit(0)) / F.least(F.lit(n), F.first(known_days))).alias(f"level_{n}")
        for n in LEVEL_DAYS
    ]
    return seen.groupBy("minor_name", "trial").agg(*means)


def _weekday_factors(daily: DataFrame, cutoff: dt.date) -> Column:
    """Map from day of the week to the store's revenue on it, relative to the mean, in the year before the cutoff."""
    past = daily.where(F.col("sale_date").between(F.lit(cutoff - dt.timedelta(days=max(LEVEL_DAYS) - 1)), F.lit(cutoff)))
    rows = past.groupBy(F.dayofweek("sale_date").alias("day")).agg(F.sum("cents").alias("cents")).collect()  # at most 7 rows
    total = sum(r["cents"] for r in rows)
    share = {r["day"]: 7 * r["cents"] / total for r in rows} if total > 0 else {}
    return F.create_map(*[F.lit(x) for day in range(1, 8) for x in (day, float(max(share.get(day, 0 if share else 1), 0)))])


def forecast_category_revenue(daily: DataFrame, cutoff: dt.date, first_day: dt.date) -> DataFrame:
    """Rows (minor_name, sale_date, forecast) for the ``HORIZON`` days after ``cutoff``.

    Learns only from days up to the cutoff, and covers every category sold by
    then; ``first_day`` is the first day of the store's data.
    """
    past = daily.where(F.col("sale_date") <= F.lit(cutoff))
    levels = _levels(past, cutoff, first_day)
    weekday = _weekday_factors(past, cutoff)
    factors = {"plain": lambda day: F.lit(1.0), "weekday": lambda day: F.element_at(weekday, F.dayofweek(day))}

    # The squared error of level x factor over a window is a sum of three parts, two of which need days with sales only.
    back = F.datediff(F.lit(cutoff), "sale_date")
    sold = past.where((back >= 0) & (back < TRIALS * HORIZON)).groupBy("minor_name", (F.floor(back / HORIZON) + 1).alias("trial"))
    sums = sold.agg(*[F.sum(F.col("cents") * f("sale_date")).alias(f"sold_{name}") for name, f in factors.items()])
    tried = levels.where(F.col("trial").between(1, min(TRIALS, (cutoff - first_day).days // HORIZON))).join(sums, ["minor_name", "trial"], "left")
    week = F.array(*[F.element_at(weekday, F.lit(day)) for day in range(1, 8)])
    squares = {"plain": F.lit(float(HORIZON)), "weekday": F.aggregate(week, F.lit(0.0), lambda s, x: s + x * x) * (HORIZON // 7)}
    methods = [(n, name) for n in LEVEL_DAYS for name in factors]
    error = lambda n, name: F.sum(
        F.col(f"level_{n}") ** 2 * squares[name] - 2 * F.col(f"level_{n}") * F.coalesce(F.col(f"sold_{name}"), F.lit(0.0))
    )
    errors = tried.groupBy("minor_name").agg(
        F.array_min(F.array(*[F.struct(error(n, name).alias("error"), F.lit(i).alias("method")) for i, (n, name) in enumerate(methods)]))["method"].alias("method")
    )

    # Without any trial, the mean of the year is used as it is.
    method = F.coalesce("method", F.lit(methods.index((max(LEVEL_DAYS), "plain"))))
    days = F.sequence(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=HORIZON)))
    names = past.select("minor_name").distinct()
    now = names.join(levels.where("trial = 0"), "minor_name", "left").join(errors, "minor_name", "left")
    values = F.array(*[F.coalesce(F.col(f"level_{n}"), F.lit(0.0)) * factors[name]("sale_date") for n, name in methods])
    return now.withColumn("sale_date", F.explode(days)).select("minor_name", "sale_date", (F.get(values, method) / 100).alias("forecast"))


def backtest_category_revenue(daily: DataFrame, cutoff: dt.date, first_day: dt.date) -> DataFrame:
    """The forecast for the days after ``cutoff`` beside what was sold on them."""
    sold = daily.select("minor_name", "sale_date", cents_to_money(F.col("cents")).alias("actual"))
    none = cents_to_money(F.lit(0))
    joined = forecast_category_revenue(daily, cutoff, first_day).join(sold, ["minor_name", "sale_date"], "left")
    return joined.select("minor_name", "sale_date", "forecast", F.coalesce("actual", none).alias("actual"))
