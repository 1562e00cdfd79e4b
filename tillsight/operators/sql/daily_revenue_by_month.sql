SELECT m.sale_month, d.sale_day, CAST(round_even(daily.revenue, 0) AS DECIMAL(24,0)) AS revenue
FROM (SELECT DISTINCT sale_month FROM kept_lines) AS m
CROSS JOIN (SELECT DISTINCT sale_day FROM kept_lines) AS d
LEFT JOIN (SELECT sale_month, sale_day, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue FROM kept_lines GROUP BY sale_month, sale_day) AS daily ON daily.sale_month = m.sale_month AND daily.sale_day = d.sale_day
