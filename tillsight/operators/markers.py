"""Chart markers of a finished report series: highest, lowest and mean point.

A marker reads the series exactly as its report outputs it, already rounded
and cut to its top n. Keys of the extremes are returned as text, ties going to
the smaller key (compared in the key's own type, so day 9 precedes day 10).
All of it is one aggregate per series (or per group of a grouped series).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.money import exact_mean
from tillsight.schema import MONEY


def _scale(df: DataFrame, column: str) -> int:
    dtype = df.schema[column].dataType
    return dtype.scale if isinstance(dtype, T.DecimalType) else 2


def series_markers(
    series: DataFrame,
    key: str | Sequence[str],
    value: str,
    by: Sequence[str] = (),
    key_text: Column | None = None,
) -> DataFrame:
    """max_key, max_value, min_key, min_value and mean_value of a series.

    ``key`` names the key column(s) that order ties; ``key_text`` is how the
    key is shown (by default the key cast to text). Null values are skipped;
    the mean is exact and rounded half to even at 2 places.
    """
    keys = [key] if isinstance(key, str) else list(key)
    text = key_text if key_text is not None else F.col(keys[0]).cast("string")
    rows = series.where(F.col(value).isNotNull()).select(
        *by, *[F.col(k) for k in keys], text.alias("_key_text"), F.col(value).alias("_v")
    )
    order_max = F.struct((-F.col("_v")).alias("v"), *[F.col(k) for k in keys])
    order_min = F.struct(F.col("_v").alias("v"), *[F.col(k) for k in keys])
    aggs = [
        F.min_by("_key_text", order_max).alias("max_key"),
        F.max("_v").cast(MONEY).alias("max_value"),
        F.min_by("_key_text", order_min).alias("min_key"),
        F.min("_v").cast(MONEY).alias("min_value"),
        exact_mean(F.sum("_v"), F.count("_v"), scale=_scale(series, value), places=2).alias("mean_value"),
    ]
    grouped = rows.groupBy(*by) if by else rows
    return grouped.agg(*aggs)
