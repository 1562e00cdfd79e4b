SELECT sale_month, major_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue
FROM kept_lines WHERE major_name IS NOT NULL GROUP BY sale_month, major_name
