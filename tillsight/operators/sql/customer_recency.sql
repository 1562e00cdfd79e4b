SELECT customer_id,
       min(sale_date) AS first_visit,
       max(sale_date) AS last_visit,
       count(DISTINCT sale_date) AS visits,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS total_spend,
       CAST(date_diff('day', max(sale_date), (SELECT max(sale_date) FROM kept_lines)) AS INTEGER) AS days_since_last_visit
FROM kept_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
