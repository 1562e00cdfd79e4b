"""The data behind the sales, customer and segment charts, and their markers.

The sales reports share one summary of the lines (revenue per day and category),
and the customer reports share one customer profile. Each is computed in one
scan of the raw lines and stored for the run; no report reads the lines again.
Each report is then written as its own dataset, replaced on a rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import iso_week_label
from tillsight.operators import cleaning, customers, markers, revenue, segments
from tillsight.plans import storage
from tillsight.sources import read_checkout_lines


def shared_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The revenue summary and the customer profile, stored for one run."""
    sales = cleaning.clean_sales(read_checkout_lines(spark, tables_dir))
    summary = storage.run_table(revenue.revenue_summary(sales), "revenue_summary")
    names = customers.major_categories(summary)
    profile = customers.customer_profile(sales, names if len(names) <= customers.MAX_WIDE_CATEGORIES else None)
    return summary, storage.run_table(profile, "customer_profile")


def chart_reports(sales: DataFrame, profile: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The deterministic chart reports, by name, over sales lines (or their summary) and profiles."""
    return {
        "monthly_revenue": lambda: revenue.monthly_revenue(sales),
        "day_of_month_average": lambda: revenue.day_of_month_average(sales),
        "daily_revenue_by_month": lambda: revenue.daily_revenue_by_month(sales),
        "day_of_month_average_excluding": lambda: revenue.day_of_month_average_excluding(sales),
        "weekly_revenue": lambda: revenue.weekly_revenue(sales),
        "product_type_share": lambda: revenue.product_type_share(sales),
        "major_category_ranking": lambda: revenue.major_category_ranking(sales),
        "top_mid_categories": lambda: revenue.top_mid_categories(sales),
        "top_minor_categories": lambda: revenue.top_minor_categories(sales),
        "top_minor_categories_by_month": lambda: revenue.top_minor_categories_by_month(sales),
        "category_mix_top_visits": lambda: customers.category_mix_top_visits(profile),
        "category_mix_top_spend": lambda: customers.category_mix_top_spend(profile),
        "category_mix_top_ticket": lambda: customers.category_mix_top_ticket(profile),
    }


def publish_sales_reports(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Write the 14 chart reports, one dataset each; returns (report, n_rows)."""
    storage.ensure_checkpoint_dir(spark)
    summary, profile = shared_tables(spark, tables_dir)
    reports = chart_reports(summary, profile)
    clustered = storage.run_table(segments.cluster_customers(profile, k=k, seed=seed), "segmented_profile")
    reports["cluster_category_ranking"] = lambda: segments.cluster_category_ranking(segments.cluster_profiles(clustered))
    counts = []
    for name, build in reports.items():
        written = storage.write_table(build(), storage.job_output(spark, tables_dir, "reports", name))
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def marked_series(sales: DataFrame, profile: DataFrame) -> list[DataFrame]:
    """Markers of every deterministic marked chart, as (report, series, markers...) frames."""
    reports = chart_reports(sales, profile)

    def plain(name: str, key, value: str, key_text=None) -> DataFrame:
        m = markers.series_markers(reports[name](), key, value, key_text=key_text)
        return m.select(F.lit(name).alias("report"), F.lit("").alias("series"), *m.columns)

    by_month = markers.series_markers(
        reports["top_minor_categories_by_month"](), "minor_name", "revenue", by=["sale_month"]
    )
    return [
        plain("day_of_month_average", "sale_day", "avg_revenue"),
        plain("day_of_month_average_excluding", "sale_day", "avg_revenue"),
        plain("weekly_revenue", ["iso_year", "sale_week"], "revenue", iso_week_label("iso_year", "sale_week")),
        plain("major_category_ranking", "major_name", "revenue"),
        plain("top_mid_categories", "mid_name", "revenue"),
        plain("top_minor_categories", "minor_name", "revenue"),
        by_month.select(
            F.lit("top_minor_categories_by_month").alias("report"),
            F.col("sale_month").cast("string").alias("series"),
            "max_key",
            "max_value",
            "min_key",
            "min_value",
            "mean_value",
        ),
        plain("category_mix_top_visits", "major_name", "spend"),
        plain("category_mix_top_spend", "major_name", "spend"),
        plain("category_mix_top_ticket", "major_name", "spend"),
    ]


def report_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers of all marked charts in one DataFrame (one job when collected)."""
    frames = marked_series(*shared_tables(spark, tables_dir))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def series_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers of the day-of-month average series."""
    sales = cleaning.clean_sales(read_checkout_lines(spark, tables_dir))
    return markers.series_markers(revenue.day_of_month_average(sales), "sale_day", "avg_revenue")
