"""Turning raw checkout lines into sales lines.

Cleaning is a chain of narrow steps (filters and projections) with no shuffle:
Spark fuses the whole chain into one whole-stage-codegen stage right after the
Parquet scan, and pushes the null checks into the scan as filters.

The rules, in the order they apply:

1. drop lines whose ``sale_ymd`` is not a real yyyymmdd date;
2. drop lines with no quantity (other nulls stay);
3. drop lines whose unit price is exactly 0 (negative and null prices stay);
4. drop lines whose amount is exactly 0 (negative and null amounts stay);
5. derive the date, ISO week, day of month, return flag and price paid.

A return is a line with a negative amount, whatever the sign of its quantity.
Returns are flagged, never removed: revenue is always net of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import (
    is_valid_ymd,
    iso_week,
    iso_week_year,
    ymd_to_date,
)
from tillsight.schema import CLEAN_COLUMNS, CODE_COLUMNS


def has_valid_date() -> Column:
    return is_valid_ymd("sale_ymd")


def has_quantity() -> Column:
    return F.col("quantity").isNotNull()


def not_zero(column: str) -> Column:
    """True unless the value is exactly 0; a null value is kept."""
    return ~F.col(column).eqNullSafe(F.lit(0))


def is_kept() -> Column:
    """The whole cleaning predicate: the rows that become sales lines."""
    return has_valid_date() & has_quantity() & not_zero("unit_price") & not_zero("amount")


def parse_sale_date(df: DataFrame) -> DataFrame:
    """Add ``sale_date``: the date ``sale_ymd`` names, null when it names none."""
    return df.withColumn("sale_date", ymd_to_date("sale_ymd"))


def drop_invalid_dates(raw: DataFrame) -> DataFrame:
    """Remove lines whose sale date is missing or not a real calendar date."""
    return raw.where(has_valid_date())


def drop_missing_quantity(df: DataFrame) -> DataFrame:
    """Remove lines with no quantity; nulls in other columns stay."""
    return df.where(has_quantity())


def drop_zero_price(df: DataFrame) -> DataFrame:
    """Remove lines whose unit price is exactly 0; negative and null prices stay."""
    return df.where(not_zero("unit_price"))


def drop_zero_amount(df: DataFrame) -> DataFrame:
    """Remove lines whose amount is exactly 0, read as cashier errors."""
    return df.where(not_zero("amount"))


def return_flag() -> Column:
    return F.when(F.col("amount") < 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def flag_returns(df: DataFrame) -> DataFrame:
    """Add ``is_return`` = 1 when the amount is negative, else 0 (also for null)."""
    return df.withColumn("is_return", return_flag())


def add_sale_week(df: DataFrame) -> DataFrame:
    """Add the ISO week number and ISO week-numbering year of ``sale_date``."""
    if "sale_date" not in df.columns:
        df = parse_sale_date(df)
    return df.withColumn("sale_week", iso_week("sale_date")).withColumn(
        "iso_year", iso_week_year("sale_date")
    )


def add_sale_day(df: DataFrame) -> DataFrame:
    """Add the day of month of ``sale_date``."""
    if "sale_date" not in df.columns:
        df = parse_sale_date(df)
    return df.withColumn("sale_day", F.dayofmonth("sale_date").cast("int"))


def actual_price() -> Column:
    """Price paid per unit, amount / quantity as a double; null for quantity 0."""
    return F.try_divide(F.col("amount").cast("double"), F.col("quantity").cast("double"))


def add_actual_price(df: DataFrame) -> DataFrame:
    return df.withColumn("actual_price", actual_price())


def round_money(df: DataFrame, column: str = "amount", places: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Add ``<column>_r<p>``: the value rounded half to even at each of ``places``."""
    for p in places:
        df = df.withColumn(f"{column}_r{p}", F.bround(F.col(column), p).cast(f"decimal(14,{p})"))
    return df


def drop_code_columns(df: DataFrame) -> DataFrame:
    """Remove the four code columns; categories are reported by name."""
    return df.drop(*CODE_COLUMNS)


def to_sales_lines(df: DataFrame) -> DataFrame:
    """Derive the cleaned columns of lines that already passed the filters."""
    sale_date = ymd_to_date("sale_ymd")
    return df.select(
        "customer_id",
        "major_name",
        "mid_name",
        "minor_name",
        sale_date.alias("sale_date"),
        "sale_month",
        "spec",
        "product_type",
        "unit",
        "quantity",
        "amount",
        "unit_price",
        "promo",
        iso_week(sale_date).alias("sale_week"),
        F.dayofmonth(sale_date).cast("int").alias("sale_day"),
        return_flag().alias("is_return"),
        actual_price().alias("actual_price"),
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw checkout lines to sales lines: all rules in one narrow stage."""
    out = to_sales_lines(raw.where(is_kept()))
    assert out.columns == CLEAN_COLUMNS
    return out


def kept_lines(raw: DataFrame) -> DataFrame:
    """The raw lines that become sales lines, with all their columns and ``sale_date``."""
    return parse_sale_date(raw.where(is_kept()))


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule, each counted at its own stage.

    One aggregate over the raw lines; ``input`` equals ``kept`` plus the four
    drop counts.
    """
    date_ok = has_valid_date()
    qty_ok = date_ok & has_quantity()
    price_ok = qty_ok & not_zero("unit_price")
    kept = price_ok & not_zero("amount")
    counts = raw.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(~date_ok).alias("invalid_date"),
        F.count_if(date_ok & ~has_quantity()).alias("missing_quantity"),
        F.count_if(qty_ok & ~not_zero("unit_price")).alias("zero_price"),
        F.count_if(price_ok & ~not_zero("amount")).alias("zero_amount"),
        F.count_if(kept).alias("kept"),
    )
    rules = ["input", "invalid_date", "missing_quantity", "zero_price", "zero_amount", "kept"]
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in rules])
        )
    )
