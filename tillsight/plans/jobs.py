"""Runnable jobs: each reads a folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``checkout_lines.parquet`` (and, for some jobs, ``till_exports.parquet`` and
``product_catalog.parquet``). Jobs that keep a table write it under the
session's output folder (see ``plans.storage``) and return the written
table read back, which also cuts the lineage for whatever runs next.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cleaning, customers, drivers, forecasts, quality, recommendations, revenue, segments, visits
from tillsight.plans import reports, storage
from tillsight.sources import read_checkout_lines, read_product_catalog, read_till_exports, till_csv

log = logging.getLogger(__name__)


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_checkout_lines(spark, tables_dir)


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales lines, planned straight over the raw scan (no table written)."""
    return cleaning.clean_sales(raw_lines(spark, tables_dir))


def product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same lines with all their raw columns, product codes included."""
    return cleaning.kept_lines(raw_lines(spark, tables_dir))


# Audits of the raw lines -----------------------------------------------------


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_shape(raw_lines(spark, tables_dir))


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_info(raw_lines(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(raw_lines(spark, tables_dir))


def missing_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_quantity_lines(raw_lines(spark, tables_dir))


def nonpositive_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.nonpositive_quantity_lines(quality.audit_stage(raw_lines(spark, tables_dir)))


def nonpositive_amount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.nonpositive_amount_lines(quality.audit_stage(raw_lines(spark, tables_dir)))


def nonpositive_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.nonpositive_price_lines(quality.audit_stage(raw_lines(spark, tables_dir)))


def zero_amount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.zero_amount_lines(quality.audit_stage(raw_lines(spark, tables_dir)))


def return_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.return_lines(sales_lines(spark, tables_dir))


def price_mismatch_lines(spark: SparkSession, tables_dir: str, tolerance: float | str = 0) -> DataFrame:
    return quality.price_mismatch_lines(sales_lines(spark, tables_dir), tolerance)


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.anomaly_counts(raw_lines(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return quality.preview(sales_lines(spark, tables_dir), n)


def catalog_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that disagree with the product master, written as a quarantine table."""
    mismatches = quality.catalog_mismatch_lines(raw_lines(spark, tables_dir), read_product_catalog(spark, tables_dir))
    written = storage.write_table(mismatches, storage.job_output(spark, tables_dir, "catalog_quarantine"))
    counts = storage.write_table(
        quality.mismatch_counts(written), storage.job_output(spark, tables_dir, "catalog_quarantine_counts")
    )
    for row in counts.collect():
        log.info("catalog mismatch %s: %d lines", row["mismatch"], row["n_rows"])
    return written


def standardise_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines with the master's categories and without repeats, written as a table that reruns replace."""
    catalog = read_product_catalog(spark, tables_dir)
    lines = quality.standardise_sales_lines(raw_lines(spark, tables_dir), catalog, keep=storage.run_table)
    return storage.write_table(lines, storage.job_output(spark, tables_dir, "standard_sales_lines"))


# Cleaning steps ----------------------------------------------------------------


def drop_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_invalid_dates(raw_lines(spark, tables_dir))


def drop_missing_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing_quantity(cleaning.drop_invalid_dates(raw_lines(spark, tables_dir)))


def drop_zero_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_zero_price(drop_missing_quantity(spark, tables_dir))


def drop_zero_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_zero_amount(drop_zero_price(spark, tables_dir))


def flag_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flag_returns(drop_zero_amount(spark, tables_dir))


def add_actual_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.add_actual_price(drop_zero_amount(spark, tables_dir))


def drop_code_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_code_columns(raw_lines(spark, tables_dir))


def parse_sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_sale_date(raw_lines(spark, tables_dir))


def add_sale_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.add_sale_week(cleaning.parse_sale_date(drop_invalid_dates(spark, tables_dir)))


def add_sale_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.add_sale_day(cleaning.parse_sale_date(drop_invalid_dates(spark, tables_dir)))


def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.round_money(sales_lines(spark, tables_dir))


def clean_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the lines into a table partitioned by sale_month; reruns replace it.

    The rows removed by each rule are written beside it and logged.
    """
    raw = raw_lines(spark, tables_dir)
    written = storage.write_table(
        cleaning.clean_sales(raw), storage.job_output(spark, tables_dir, "sales_lines"), partition_by=["sale_month"]
    )
    counts = storage.write_table(cleaning.cleaning_counts(raw), storage.job_output(spark, tables_dir, "cleaning_counts"))
    for row in counts.collect():
        log.info("cleaning %s: %d rows", row["rule"], row["n_rows"])
    return written


def month_lines(spark: SparkSession, tables_dir: str, month: int = 201602) -> DataFrame:
    return revenue.month_lines(sales_lines(spark, tables_dir), month)


def customer_lines(spark: SparkSession, tables_dir: str, customer_id: int = 6200000000000001) -> DataFrame:
    return customers.customer_lines(sales_lines(spark, tables_dir), customer_id)


# Revenue reports ---------------------------------------------------------------


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue(sales_lines(spark, tables_dir))


def month_day_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.month_day_pivot(sales_lines(spark, tables_dir))


def day_of_month_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.day_of_month_average(sales_lines(spark, tables_dir))


def daily_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_revenue_by_month(sales_lines(spark, tables_dir))


def day_of_month_average_excluding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.day_of_month_average_excluding(sales_lines(spark, tables_dir))


def weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.weekly_revenue(sales_lines(spark, tables_dir))


def product_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.product_type_share(sales_lines(spark, tables_dir))


def major_category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.major_category_ranking(sales_lines(spark, tables_dir))


def top_mid_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_mid_categories(sales_lines(spark, tables_dir))


def top_minor_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_minor_categories(sales_lines(spark, tables_dir))


def top_minor_categories_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_minor_categories_by_month(sales_lines(spark, tables_dir))


def monthly_major_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_major_category_revenue(sales_lines(spark, tables_dir))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.approx_distinct_customers_by_month(sales_lines(spark, tables_dir))


def promo_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.promo_revenue_share(sales_lines(spark, tables_dir))


def category_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.category_return_rate(sales_lines(spark, tables_dir))


def category_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.category_month_over_month(sales_lines(spark, tables_dir))


def holiday_category_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.holiday_category_uplift(sales_lines(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.revenue_change_drivers(product_lines(spark, tables_dir))


def price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.price_response(product_lines(spark, tables_dir))


def revenue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.revenue_completeness(product_lines(spark, tables_dir))


def forecast_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of the last four weeks beside what was sold.

    The forecasts for the four weeks after the data are written as the table
    ``category_forecast``.
    """
    sales = sales_lines(spark, tables_dir)
    daily = storage.run_table(forecasts.daily_category_revenue(sales), "daily_category_revenue")
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    if last is None:  # no lines: any day does
        first = last = dt.date(2000, 1, 1)
    storage.write_table(
        forecasts.forecast_category_revenue(daily, last, first), storage.job_output(spark, tables_dir, "category_forecast")
    )
    return forecasts.backtest_category_revenue(daily, last - dt.timedelta(days=forecasts.HORIZON), first)


# Customers -----------------------------------------------------------------------


def distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.distinct_customers(sales_lines(spark, tables_dir))


def customer_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_line_counts(sales_lines(spark, tables_dir))


def customer_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_visits(sales_lines(spark, tables_dir))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_spend(sales_lines(spark, tables_dir))


def customer_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_category_spend(sales_lines(spark, tables_dir))


def customer_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_recency(sales_lines(spark, tables_dir))


def match_returns_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.match_returns_to_purchases(product_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.cohort_retention(sales_lines(spark, tables_dir))


def categories_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.categories_bought_together(sales_lines(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Ten new products for each customer, learned without the last ``days``, so that hits can be counted.

    Recommendations learned from all lines are written as the table
    ``product_recommendations``. How much each list trusts similar customers is
    settled on the ``days`` before those it is made for.
    """
    storage.ensure_checkpoint_dir(spark)
    lines = product_lines(spark, tables_dir)
    bought = storage.run_table(recommendations.purchases(lines), "purchases")
    last = lines.agg(F.max("sale_date")).first()[0] or dt.date(2000, 1, 1)
    columns = "customer_id long, rank int, product_code string, score double"
    trust, lists = recommendations.TRUST[0], spark.createDataFrame([], columns)
    latest = lists
    for weeks_back in (2, 1, 0):
        cutoff = last - dt.timedelta(days=weeks_back * days)
        before = bought.where(F.col("first_day") <= F.lit(cutoff)).drop("first_day")
        taste = recommendations.learn(before, keep=storage.run_table)
        if taste is None:
            continue
        if weeks_back < 2:
            latest = storage.run_table(recommendations.recommend(taste, (trust,)).drop("trust"), "recommendations")
        if weeks_back == 1:
            lists = latest
        if weeks_back:
            days_after = F.col("first_day").between(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=days)))
            later = bought.where(days_after)
            tried = recommendations.recommend(recommendations.only_customers_of(taste, later), recommendations.TRUST)
            trust = recommendations.best_trust(tried, later)
    storage.write_table(latest, storage.job_output(spark, tables_dir, "product_recommendations"))
    return lists


def _customer_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    sales = sales_lines(spark, tables_dir)
    return [
        customers.customer_visits(sales),
        customers.customer_spend(sales),
        customers.customer_category_spend(sales),
    ]


def combine_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.combine_columns(_customer_tables(spark, tables_dir), "customer_id")


def merge_customer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.merge_customer_tables(*_customer_tables(spark, tables_dir))


def add_avg_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_ticket(sales_lines(spark, tables_dir))


def built_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_profile(sales_lines(spark, tables_dir))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer profile, stored for the steps of one run."""
    return storage.run_table(built_profile(spark, tables_dir), "customer_profile")


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the customer profile and write it; returns the written table."""
    return storage.write_table(built_profile(spark, tables_dir), storage.job_output(spark, tables_dir, "customer_profile"))


def top_customers_by_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers_by_visits(customers.customer_ticket(sales_lines(spark, tables_dir)))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers_by_spend(customers.customer_ticket(sales_lines(spark, tables_dir)))


def top_customers_by_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers_by_ticket(customers.customer_ticket(sales_lines(spark, tables_dir)))


def category_mix_top_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.category_mix_top_visits(built_profile(spark, tables_dir))


def category_mix_top_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.category_mix_top_spend(built_profile(spark, tables_dir))


def category_mix_top_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.category_mix_top_ticket(built_profile(spark, tables_dir))


# Segments ------------------------------------------------------------------------


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.scale_features(profile_table(spark, tables_dir))


def segmented_profile(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """The written profile with each customer's k-means cluster, written too."""
    storage.ensure_checkpoint_dir(spark)
    clustered = segments.cluster_customers(profile_table(spark, tables_dir), k=k, seed=seed)
    return storage.run_table(clustered, "segmented_profile")


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmented_profile(spark, tables_dir).select("customer_id", "cluster")


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.cluster_profiles(segmented_profile(spark, tables_dir))


def cluster_category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.cluster_category_ranking(segments.cluster_profiles(segmented_profile(spark, tables_dir)))


def segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segment labels, written as a table."""
    labels = segments.segment_labels(segmented_profile(spark, tables_dir))
    return storage.write_table(labels, storage.job_output(spark, tables_dir, "segment_labels"))


def labelled_cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.labelled_cluster_profiles(segmented_profile(spark, tables_dir))


def segment_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = segments.segment_labels(segmented_profile(spark, tables_dir))
    return segments.segment_monthly_revenue(sales_lines(spark, tables_dir), labels)


# Till exports ----------------------------------------------------------------------


def ingest_till_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw till exports into a lines table; quarantine unparseable lines.

    Writes the parsed lines, the quarantined lines (file_id, line_no, raw) and
    the parsed / quarantined / empty counts, and returns the parsed table.
    """
    exports = read_till_exports(spark, tables_dir)
    result = till_csv.parse_till_exports(exports, keep=lambda outcomes: storage.run_table(outcomes, "till-outcomes"))
    written = storage.write_table(result.lines, storage.job_output(spark, tables_dir, "till_lines"))
    storage.write_table(result.quarantine, storage.job_output(spark, tables_dir, "till_quarantine"))
    counts = storage.write_table(result.counts, storage.job_output(spark, tables_dir, "till_counts"))
    for row in counts.collect():
        log.info("till export lines %s: %d", row["outcome"], row["n_lines"])
    return written


# Chart data and markers --------------------------------------------------------------


def series_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_markers(spark, tables_dir)


def report_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_markers(spark, tables_dir)


def publish_sales_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publish_sales_reports(spark, tables_dir)


def silhouette_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of k-means for k = 2..6, to choose the number of segments."""
    storage.ensure_checkpoint_dir(spark)
    return segments.silhouette_by_k(profile_table(spark, tables_dir))
