"""Column expressions shared by the operators."""

from tillsight.functions.dates import (
    is_valid_ymd,
    iso_week,
    iso_week_label,
    iso_week_year,
    ymd_to_date,
)
from tillsight.functions.money import (
    divide_half_even,
    exact_mean,
    net_revenue,
    round_half_even,
)

__all__ = [
    "divide_half_even",
    "exact_mean",
    "is_valid_ymd",
    "iso_week",
    "iso_week_label",
    "iso_week_year",
    "net_revenue",
    "round_half_even",
    "ymd_to_date",
]
