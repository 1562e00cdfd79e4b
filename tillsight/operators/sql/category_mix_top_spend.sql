SELECT CAST(row_number() OVER (ORDER BY spend DESC, major_name ASC) AS INTEGER) AS rank, major_name, spend
FROM (
    SELECT major_name, CAST(round_even(sum(spend), 2) AS DECIMAL(24,2)) AS spend
    FROM customer_profile_lines
    WHERE customer_id IN (
        SELECT customer_id FROM (SELECT DISTINCT customer_id, visits, total_spend, avg_ticket FROM customer_profile_lines) AS p
        ORDER BY total_spend DESC, customer_id ASC LIMIT 10)
    GROUP BY major_name
) AS t
