"""Small checkout-line tables built by the tests."""

import datetime as dt
from decimal import Decimal

from tillsight.schema import RAW_SCHEMA

ARRIVED = dt.datetime(2015, 5, 1, 20, 0, tzinfo=dt.timezone.utc)


def _decimal(v):
    return None if v is None else Decimal(str(v))


def line(customer_id, major_name, sale_ymd, quantity, amount, unit_price, **extra):
    """One raw checkout line; unspecified columns get plain values."""
    row = {
        "customer_id": customer_id,
        "major_code": "10",
        "major_name": major_name,
        "mid_code": "1001",
        "mid_name": extra.get("mid_name", f"{major_name} mid" if major_name else None),
        "minor_code": "100101",
        "minor_name": extra.get("minor_name", f"{major_name} minor" if major_name else None),
        "sale_ymd": sale_ymd,
        "sale_month": None if sale_ymd is None else int(str(sale_ymd)[:6]),
        "product_code": "1001010001",
        "spec": "",
        "product_type": extra.get("product_type", "general"),
        "unit": "piece",
        "quantity": _decimal(quantity),
        "amount": _decimal(amount),
        "unit_price": _decimal(unit_price),
        "promo": extra.get("promo", "否"),
        "received_at": ARRIVED,
    }
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
