SELECT v.customer_id, CAST(v.visits AS BIGINT) AS visits, s.total_spend, c.category_spend
FROM (SELECT customer_id, count(DISTINCT sale_date) AS visits FROM kept_lines WHERE customer_id IS NOT NULL GROUP BY customer_id) AS v
FULL JOIN (SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS total_spend FROM kept_lines
           WHERE customer_id IS NOT NULL GROUP BY customer_id) AS s USING (customer_id)
FULL JOIN (SELECT p.customer_id, MAP(list(p.major_name ORDER BY p.major_name), list(p.spend ORDER BY p.major_name)) AS category_spend
FROM customer_profile_lines AS p
WHERE p.customer_id IN (SELECT customer_id FROM kept_lines WHERE major_name IS NOT NULL)
GROUP BY p.customer_id) AS c USING (customer_id)
