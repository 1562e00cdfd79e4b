SELECT l.customer_id,
       CASE WHEN c.product_code IS NULL THEN l.major_code ELSE c.major_code END AS major_code,
       CASE WHEN c.product_code IS NULL THEN l.major_name ELSE c.major_name END AS major_name,
       CASE WHEN c.product_code IS NULL THEN l.mid_code ELSE c.mid_code END AS mid_code,
       CASE WHEN c.product_code IS NULL THEN l.mid_name ELSE c.mid_name END AS mid_name,
       CASE WHEN c.product_code IS NULL THEN l.minor_code ELSE c.minor_code END AS minor_code,
       CASE WHEN c.product_code IS NULL THEN l.minor_name ELSE c.minor_name END AS minor_name,
       l.sale_ymd,
       l.sale_month,
       l.product_code,
       l.spec,
       l.product_type,
       l.unit,
       l.quantity,
       l.amount,
       l.unit_price,
       l.promo,
       l.received_at,
       count(*) AS copies
FROM checkout_lines l LEFT JOIN product_catalog c ON l.product_code = c.product_code
GROUP BY ALL
