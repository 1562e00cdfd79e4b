SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS total_spend FROM kept_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
