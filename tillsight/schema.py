"""Column names and types of checkout lines, cleaned sales lines and profiles."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields a till writes, in the order of the checkout_lines table.
INPUT_COLUMNS = [
    "customer_id",
    "major_code",
    "major_name",
    "mid_code",
    "mid_name",
    "minor_code",
    "minor_name",
    "sale_ymd",
    "sale_month",
    "product_code",
    "spec",
    "product_type",
    "unit",
    "quantity",
    "amount",
    "unit_price",
    "promo",
]

# Loaded checkout lines also carry the arrival time of their export.
RAW_COLUMNS = INPUT_COLUMNS + ["received_at"]

INPUT_TYPES = {
    "customer_id": T.LongType(),
    "major_code": T.StringType(),
    "major_name": T.StringType(),
    "mid_code": T.StringType(),
    "mid_name": T.StringType(),
    "minor_code": T.StringType(),
    "minor_name": T.StringType(),
    "sale_ymd": T.IntegerType(),
    "sale_month": T.IntegerType(),
    "product_code": T.StringType(),
    "spec": T.StringType(),
    "product_type": T.StringType(),
    "unit": T.StringType(),
    "quantity": T.DecimalType(12, 3),
    "amount": T.DecimalType(14, 2),
    "unit_price": T.DecimalType(14, 2),
    "promo": T.StringType(),
}

RAW_SCHEMA = T.StructType(
    [T.StructField(c, INPUT_TYPES[c], True) for c in INPUT_COLUMNS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

# Codes the reports never use; categories are reported by name.
CODE_COLUMNS = ["major_code", "mid_code", "minor_code", "product_code"]

# The category hierarchy as it is stored on every line and in the product master.
CATEGORY_COLUMNS = [
    "major_code",
    "major_name",
    "mid_code",
    "mid_name",
    "minor_code",
    "minor_name",
]

# Cleaned sales lines: the input without codes and arrival time, plus derived columns.
CLEAN_COLUMNS = [
    "customer_id",
    "major_name",
    "mid_name",
    "minor_name",
    "sale_date",
    "sale_month",
    "spec",
    "product_type",
    "unit",
    "quantity",
    "amount",
    "unit_price",
    "promo",
    "sale_week",
    "sale_day",
    "is_return",
    "actual_price",
]

MONEY = T.DecimalType(24, 2)
WHOLE_MONEY = T.DecimalType(24, 0)

# Header names the tills write, mapped to our column names.
TILL_HEADER_NAMES = {
    "顾客编号": "customer_id",
    "大类编码": "major_code",
    "大类名称": "major_name",
    "中类编码": "mid_code",
    "中类名称": "mid_name",
    "小类编码": "minor_code",
    "小类名称": "minor_name",
    "销售日期": "sale_ymd",
    "销售月份": "sale_month",
    "商品编码": "product_code",
    "规格型号": "spec",
    "商品类型": "product_type",
    "单位": "unit",
    "销售数量": "quantity",
    "销售金额": "amount",
    "商品单价": "unit_price",
    "是否促销": "promo",
}
