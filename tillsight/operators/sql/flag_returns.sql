SELECT customer_id, major_code, major_name, mid_code, mid_name, minor_code, minor_name, sale_ymd, sale_month, product_code, spec, product_type, unit, quantity, amount, unit_price, promo, received_at, CAST(CASE WHEN amount < 0 THEN 1 ELSE 0 END AS INTEGER) AS is_return FROM valid_lines WHERE quantity IS NOT NULL AND unit_price IS DISTINCT FROM 0 AND amount IS DISTINCT FROM 0
