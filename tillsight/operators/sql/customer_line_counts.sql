SELECT customer_id, CAST(count(*) AS BIGINT) AS lines FROM kept_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
