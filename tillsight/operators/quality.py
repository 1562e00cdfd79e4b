"""Audits of checkout lines: shape, column profile, anomaly listings and counts.

Listings return the offending rows unchanged; they never remove anything.
Counts are one aggregate over the lines with one conditional count per rule,
so a full audit reads the table once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.cleaning import has_quantity, has_valid_date, is_kept, not_zero
from tillsight.schema import CATEGORY_COLUMNS


def _rows(counts: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one wide row of counts into one row per struct."""
    return counts.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """Rows (repeats included) and columns of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def table_info(df: DataFrame) -> DataFrame:
    """Name, Spark type, position and non-null count of every column."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i).cast("int").alias("position"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows(counts, structs)


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column; empty strings are values, not nulls."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("n_null"))
        for i, c in enumerate(df.columns)
    ]
    return _rows(counts, structs)


def audit_stage(raw: DataFrame) -> DataFrame:
    """Lines with a valid date and a quantity: the stage the value audits see."""
    return raw.where(has_valid_date() & has_quantity())


def missing_quantity_lines(raw: DataFrame) -> DataFrame:
    """Lines with a valid date but no quantity."""
    return raw.where(has_valid_date() & ~has_quantity())


def nonpositive_quantity_lines(stage: DataFrame) -> DataFrame:
    return stage.where(F.col("quantity") <= 0)


def nonpositive_amount_lines(stage: DataFrame) -> DataFrame:
    return stage.where(F.col("amount") <= 0)


def nonpositive_price_lines(stage: DataFrame) -> DataFrame:
    """Lines with unit price <= 0; negative prices are only listed, cleaning keeps them."""
    return stage.where(F.col("unit_price") <= 0)


def zero_amount_lines(stage: DataFrame) -> DataFrame:
    """Lines whose amount is exactly 0, read as cashier errors."""
    return stage.where(F.col("amount") == 0)


def return_lines(sales: DataFrame) -> DataFrame:
    """Sales lines with a negative amount."""
    return sales.where(F.col("amount") < 0)


def price_mismatch(tolerance: float | str = 0) -> Column:
    """True when |unit_price x quantity - amount| > tolerance, or any of them is null.

    The product of two decimals is exact, so float noise is never flagged.
    """
    diff = F.abs(F.col("unit_price") * F.col("quantity") - F.col("amount"))
    return F.coalesce(diff > F.lit(str(tolerance)).cast("decimal(20,6)"), F.lit(True))


def price_mismatch_lines(sales: DataFrame, tolerance: float | str = 0) -> DataFrame:
    return sales.where(price_mismatch(tolerance))


def anomaly_counts(raw: DataFrame) -> DataFrame:
    """Rows each audit rule finds, each at its own cleaning stage; one pass."""
    date_ok = has_valid_date()
    stage = date_ok & has_quantity()
    kept = is_kept()
    counts = raw.agg(
        F.count_if(~date_ok).alias("invalid_date"),
        F.count_if(date_ok & ~has_quantity()).alias("missing_quantity"),
        F.count_if(stage & (F.col("quantity") <= 0)).alias("nonpositive_quantity"),
        F.count_if(stage & (F.col("amount") <= 0)).alias("nonpositive_amount"),
        F.count_if(stage & (F.col("unit_price") <= 0)).alias("nonpositive_price"),
        F.count_if(stage & (F.col("amount") == 0)).alias("zero_amount"),
        F.count_if(kept & price_mismatch(0)).alias("price_mismatch"),
    )
    rules = [
        "invalid_date",
        "missing_quantity",
        "nonpositive_quantity",
        "nonpositive_amount",
        "nonpositive_price",
        "zero_amount",
        "price_mismatch",
    ]
    return _rows(counts, [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in rules])


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows in a total order: by default every column ascending, nulls first."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in cols]).limit(n)


def _with_master(lines: DataFrame, catalog: DataFrame, broadcast_max_rows: int) -> DataFrame:
    """The lines with ``_known`` and the master's categories as ``_m_`` columns, null for unknown products."""
    master = catalog.select(
        F.col("product_code").alias("_code"),
        F.lit(True).alias("_known"),
        *[F.col(c).alias(f"_m_{c}") for c in CATEGORY_COLUMNS],
    )
    if catalog.count() <= broadcast_max_rows:
        master = F.broadcast(master)
    return lines.join(master, lines["product_code"] == master["_code"], "left")


def standardise_sales_lines(
    lines: DataFrame,
    catalog: DataFrame,
    broadcast_max_rows: int = 200_000,
    broadcast_max_repeats: int = 5_000_000,
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df.persist(),
) -> DataFrame:
    """The lines with the product master's categories, equal ones folded into one with ``copies``.

    Lines of unknown products keep their own categories. Lines are equal when
    all columns are, nulls included. Only 64-bit hashes of all lines are
    shuffled; those found more than once, stored by ``keep``, are broadcast, and
    whole lines are shuffled and compared only where their hash is among them.
    With more than ``broadcast_max_repeats`` such hashes, all lines are. The
    master joins as in ``catalog_mismatch_lines``.
    """
    joined = _with_master(lines, catalog, broadcast_max_rows)
    corrected = joined.select(
        *[
            F.when(F.col("_known"), F.col(f"_m_{c}")).otherwise(F.col(c)).alias(c) if c in CATEGORY_COLUMNS else F.col(c)
            for c in lines.columns
        ]
    )
    hashed = corrected.withColumn("_hash", F.xxhash64(*lines.columns))
    found = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = keep(found.select("_hash"), "repeated_lines")

    def fold(some: DataFrame) -> DataFrame:
        return some.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))

    if repeated.count() > broadcast_max_repeats:
        return fold(corrected)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*lines.columns, F.lit(1).cast("bigint").alias("copies"))
    return single.unionByName(fold(hashed.join(F.broadcast(repeated), "_hash", "left_semi")))


def catalog_mismatch_lines(lines: DataFrame, catalog: DataFrame, broadcast_max_rows: int = 200_000) -> DataFrame:
    """Lines whose product is unknown or whose categories differ from the master.

    ``mismatch`` is 'unknown_product', or the differing category columns in
    hierarchy order joined by ','. The product master is a dimension: it is
    broadcast when its row count is within ``broadcast_max_rows`` (about 40 MB
    of category columns at the default), otherwise joined by shuffle, where
    adaptive execution splits a hot product.
    """
    joined = _with_master(lines, catalog, broadcast_max_rows)
    differs = [
        F.when(~F.col(c).eqNullSafe(F.col(f"_m_{c}")), F.lit(c)) for c in CATEGORY_COLUMNS
    ]
    mismatch = F.when(F.col("_known").isNull(), F.lit("unknown_product")).otherwise(
        F.concat_ws(",", *differs)
    )
    out = joined.select(*lines.columns, mismatch.alias("mismatch"))
    return out.where(F.col("mismatch") != "")


def mismatch_counts(mismatches: DataFrame) -> DataFrame:
    """Number of quarantined lines per mismatch value."""
    return mismatches.groupBy("mismatch").agg(F.count(F.lit(1)).alias("n_rows"))
