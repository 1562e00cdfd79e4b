WITH daily AS (
    SELECT sale_month, sale_day, coalesce(sum(amount), 0) AS revenue
    FROM kept_lines GROUP BY sale_month, sale_day
),
s AS (
    SELECT sale_day,
           CAST(round_even(CAST(sum(revenue) * 100 AS HUGEINT) / count(*), 0) / 100 AS DECIMAL(24,2)) AS v
    FROM daily GROUP BY sale_day
)
SELECT (SELECT CAST(sale_day AS VARCHAR) FROM s ORDER BY v DESC, sale_day ASC LIMIT 1) AS max_key,
       CAST(max(v) AS DECIMAL(24,2)) AS max_value,
       (SELECT CAST(sale_day AS VARCHAR) FROM s ORDER BY v ASC, sale_day ASC LIMIT 1) AS min_key,
       CAST(min(v) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(v) * 100 AS HUGEINT) / count(*), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM s
