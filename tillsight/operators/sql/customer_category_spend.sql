SELECT p.customer_id, MAP(list(p.major_name ORDER BY p.major_name), list(p.spend ORDER BY p.major_name)) AS category_spend
FROM customer_profile_lines AS p
WHERE p.customer_id IN (SELECT customer_id FROM kept_lines WHERE major_name IS NOT NULL)
GROUP BY p.customer_id
