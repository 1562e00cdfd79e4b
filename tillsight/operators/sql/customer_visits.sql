SELECT customer_id, CAST(count(DISTINCT sale_date) AS BIGINT) AS visits FROM kept_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
