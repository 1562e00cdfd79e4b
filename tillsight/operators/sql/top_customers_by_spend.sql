SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, total_spend
FROM (SELECT DISTINCT customer_id, CAST(visits AS BIGINT) AS visits, total_spend, avg_ticket FROM customer_profile_lines) AS p
QUALIFY rank <= 10
