SELECT customer_id, major_name, mid_name, minor_name, sale_date, sale_month, spec,
       product_type, unit, quantity, amount, unit_price, promo,
       CAST(week(sale_date) AS INTEGER) AS sale_week,
       CAST(day(sale_date) AS INTEGER) AS sale_day,
       CAST(CASE WHEN amount < 0 THEN 1 ELSE 0 END AS INTEGER) AS is_return,
       CASE WHEN quantity <> 0 THEN CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) END AS actual_price
FROM valid_lines
WHERE quantity IS NOT NULL
  AND unit_price IS DISTINCT FROM 0
  AND amount IS DISTINCT FROM 0
