SELECT customer_id, major_code, major_name, mid_code, mid_name, minor_code, minor_name, sale_ymd, sale_month, product_code, spec, product_type, unit, quantity, amount, unit_price, promo, received_at, sale_date, CAST(week(sale_date) AS INTEGER) AS sale_week, CAST(isoyear(sale_date) AS INTEGER) AS iso_year FROM valid_lines
