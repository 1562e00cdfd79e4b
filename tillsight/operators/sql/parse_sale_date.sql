SELECT customer_id, major_code, major_name, mid_code, mid_name, minor_code, minor_name, sale_ymd, sale_month, product_code, spec, product_type, unit, quantity, amount, unit_price, promo, received_at,
       CASE WHEN sale_ymd BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST(sale_ymd AS VARCHAR), '%Y%m%d') AS DATE) END AS sale_date
FROM checkout_lines
