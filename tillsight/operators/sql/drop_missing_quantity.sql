SELECT customer_id, major_code, major_name, mid_code, mid_name, minor_code, minor_name, sale_ymd, sale_month, product_code, spec, product_type, unit, quantity, amount, unit_price, promo, received_at FROM valid_lines WHERE quantity IS NOT NULL
