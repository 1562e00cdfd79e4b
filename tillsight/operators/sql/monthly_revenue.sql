SELECT sale_month, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue FROM kept_lines GROUP BY sale_month
