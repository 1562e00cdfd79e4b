"""Sources: stored tables and raw till CSV exports."""

from tillsight.sources.checkout import (
    read_checkout_lines,
    read_product_catalog,
    read_table,
    read_till_exports,
    table_path,
)

__all__ = [
    "read_checkout_lines",
    "read_product_catalog",
    "read_table",
    "read_till_exports",
    "table_path",
]
