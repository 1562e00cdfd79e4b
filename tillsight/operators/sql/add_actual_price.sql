SELECT customer_id, major_code, major_name, mid_code, mid_name, minor_code, minor_name, sale_ymd, sale_month, product_code, spec, product_type, unit, quantity, amount, unit_price, promo, received_at,
       CASE WHEN quantity <> 0 THEN CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) END AS actual_price
FROM valid_lines WHERE quantity IS NOT NULL AND unit_price IS DISTINCT FROM 0 AND amount IS DISTINCT FROM 0
