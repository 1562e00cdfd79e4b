SELECT c.customer_id, c.visits, c.total_spend, c.avg_ticket, g.major_name,
       CAST(coalesce(s.spend, 0) AS DECIMAL(24,2)) AS spend
FROM (
    SELECT customer_id,
           count(DISTINCT sale_date) AS visits,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS total_spend,
           CAST(round_even(CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) / count(DISTINCT sale_date), 0) / 100
                AS DECIMAL(24,2)) AS avg_ticket
    FROM kept_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
) AS c
CROSS JOIN (SELECT DISTINCT major_name FROM kept_lines WHERE major_name IS NOT NULL) AS g
LEFT JOIN (
    SELECT customer_id, major_name, sum(amount) AS spend
    FROM kept_lines WHERE customer_id IS NOT NULL AND major_name IS NOT NULL
    GROUP BY customer_id, major_name
) AS s ON s.customer_id = c.customer_id AND s.major_name = g.major_name
