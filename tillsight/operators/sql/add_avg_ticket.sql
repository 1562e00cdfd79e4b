SELECT DISTINCT customer_id, CAST(visits AS BIGINT) AS visits, total_spend, avg_ticket FROM customer_profile_lines
