SELECT CAST(isoyear(sale_date) AS INTEGER) AS iso_year, sale_week,
       CAST(round_even(coalesce(sum(amount), 0), 0) AS DECIMAL(24,0)) AS revenue
FROM kept_lines
GROUP BY ALL
