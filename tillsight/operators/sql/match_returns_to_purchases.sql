SELECT r.customer_id, r.product_code, r.sale_date, r.quantity, r.amount,
       p.sale_date AS purchase_date,
       CAST(date_diff('day', p.sale_date, r.sale_date) AS INTEGER) AS days_since_purchase
FROM (SELECT * FROM kept_product_lines WHERE amount < 0) AS r
ASOF LEFT JOIN (SELECT * FROM kept_product_lines WHERE amount > 0) AS p
  ON r.customer_id = p.customer_id AND r.product_code = p.product_code AND r.sale_date >= p.sale_date
