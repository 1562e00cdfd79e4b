SELECT t."column", t.data_type, CAST(t.position AS INTEGER) AS position, CAST(n.non_null AS BIGINT) AS non_null
FROM (VALUES
    ('customer_id', 'bigint', 0),
    ('major_code', 'string', 1),
    ('major_name', 'string', 2),
    ('mid_code', 'string', 3),
    ('mid_name', 'string', 4),
    ('minor_code', 'string', 5),
    ('minor_name', 'string', 6),
    ('sale_ymd', 'int', 7),
    ('sale_month', 'int', 8),
    ('product_code', 'string', 9),
    ('spec', 'string', 10),
    ('product_type', 'string', 11),
    ('unit', 'string', 12),
    ('quantity', 'decimal(12,3)', 13),
    ('amount', 'decimal(14,2)', 14),
    ('unit_price', 'decimal(14,2)', 15),
    ('promo', 'string', 16),
    ('received_at', 'timestamp', 17)
) AS t("column", data_type, position)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM checkout_lines) ON COLUMNS(*) INTO NAME "column" VALUE non_null) AS n
USING ("column")
