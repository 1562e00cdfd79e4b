SELECT sale_day,
       CAST(round_even(CAST(sum(revenue) * 100 AS HUGEINT) / count(*), 0) / 100 AS DECIMAL(24,2)) AS avg_revenue
FROM (SELECT sale_month, sale_day, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue FROM kept_lines GROUP BY sale_month, sale_day) AS daily
GROUP BY sale_day
