SELECT l.customer_id, l.major_code, l.major_name, l.mid_code, l.mid_name, l.minor_code, l.minor_name, l.sale_ymd, l.sale_month, l.product_code, l.spec, l.product_type, l.unit, l.quantity, l.amount, l.unit_price, l.promo, l.received_at,
       CASE WHEN c.product_code IS NULL THEN 'unknown_product'
            ELSE concat_ws(',',
                CASE WHEN l.major_code IS DISTINCT FROM c.major_code THEN 'major_code' END,
                CASE WHEN l.major_name IS DISTINCT FROM c.major_name THEN 'major_name' END,
                CASE WHEN l.mid_code IS DISTINCT FROM c.mid_code THEN 'mid_code' END,
                CASE WHEN l.mid_name IS DISTINCT FROM c.mid_name THEN 'mid_name' END,
                CASE WHEN l.minor_code IS DISTINCT FROM c.minor_code THEN 'minor_code' END,
                CASE WHEN l.minor_name IS DISTINCT FROM c.minor_name THEN 'minor_name' END)
       END AS mismatch
FROM checkout_lines AS l
LEFT JOIN product_catalog AS c ON l.product_code = c.product_code
WHERE c.product_code IS NULL
   OR l.major_code IS DISTINCT FROM c.major_code OR l.major_name IS DISTINCT FROM c.major_name
   OR l.mid_code IS DISTINCT FROM c.mid_code OR l.mid_name IS DISTINCT FROM c.mid_name
   OR l.minor_code IS DISTINCT FROM c.minor_code OR l.minor_name IS DISTINCT FROM c.minor_name
