SELECT 'day_of_month_average' AS report, '' AS series,
       first(CAST(sale_day AS VARCHAR) ORDER BY avg_revenue DESC, sale_day ASC) AS max_key,
       CAST(max(avg_revenue) AS DECIMAL(24,2)) AS max_value,
       first(CAST(sale_day AS VARCHAR) ORDER BY avg_revenue ASC, sale_day ASC) AS min_key,
       CAST(min(avg_revenue) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(avg_revenue) * 100 AS HUGEINT) / count(avg_revenue), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:day_of_month_average}} AS s
WHERE avg_revenue IS NOT NULL
UNION ALL
SELECT 'day_of_month_average_excluding' AS report, '' AS series,
       first(CAST(sale_day AS VARCHAR) ORDER BY avg_revenue DESC, sale_day ASC) AS max_key,
       CAST(max(avg_revenue) AS DECIMAL(24,2)) AS max_value,
       first(CAST(sale_day AS VARCHAR) ORDER BY avg_revenue ASC, sale_day ASC) AS min_key,
       CAST(min(avg_revenue) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(avg_revenue) * 100 AS HUGEINT) / count(avg_revenue), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:day_of_month_average_excluding}} AS s
WHERE avg_revenue IS NOT NULL
UNION ALL
SELECT 'weekly_revenue' AS report, '' AS series,
       first(printf('%04d-W%02d', iso_year, sale_week) ORDER BY revenue DESC, iso_year ASC, sale_week ASC) AS max_key,
       CAST(max(revenue) AS DECIMAL(24,2)) AS max_value,
       first(printf('%04d-W%02d', iso_year, sale_week) ORDER BY revenue ASC, iso_year ASC, sale_week ASC) AS min_key,
       CAST(min(revenue) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(revenue) * 100 AS HUGEINT) / count(revenue), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:weekly_revenue}} AS s
WHERE revenue IS NOT NULL
UNION ALL
SELECT 'major_category_ranking' AS report, '' AS series,
       first(CAST(major_name AS VARCHAR) ORDER BY revenue DESC, major_name ASC) AS max_key,
       CAST(max(revenue) AS DECIMAL(24,2)) AS max_value,
       first(CAST(major_name AS VARCHAR) ORDER BY revenue ASC, major_name ASC) AS min_key,
       CAST(min(revenue) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(revenue) * 100 AS HUGEINT) / count(revenue), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:major_category_ranking}} AS s
WHERE revenue IS NOT NULL
UNION ALL
SELECT 'top_mid_categories' AS report, '' AS series,
       first(CAST(mid_name AS VARCHAR) ORDER BY revenue DESC, mid_name ASC) AS max_key,
       CAST(max(revenue) AS DECIMAL(24,2)) AS max_value,
       first(CAST(mid_name AS VARCHAR) ORDER BY revenue ASC, mid_name ASC) AS min_key,
       CAST(min(revenue) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(revenue) * 100 AS HUGEINT) / count(revenue), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:top_mid_categories}} AS s
WHERE revenue IS NOT NULL
UNION ALL
SELECT 'top_minor_categories' AS report, '' AS series,
       first(CAST(minor_name AS VARCHAR) ORDER BY revenue DESC, minor_name ASC) AS max_key,
       CAST(max(revenue) AS DECIMAL(24,2)) AS max_value,
       first(CAST(minor_name AS VARCHAR) ORDER BY revenue ASC, minor_name ASC) AS min_key,
       CAST(min(revenue) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(revenue) * 100 AS HUGEINT) / count(revenue), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:top_minor_categories}} AS s
WHERE revenue IS NOT NULL
UNION ALL
SELECT 'top_minor_categories_by_month' AS report, CAST(sale_month AS VARCHAR) AS series,
       first(CAST(minor_name AS VARCHAR) ORDER BY revenue DESC, minor_name ASC) AS max_key,
       CAST(max(revenue) AS DECIMAL(24,2)) AS max_value,
       first(CAST(minor_name AS VARCHAR) ORDER BY revenue ASC, minor_name ASC) AS min_key,
       CAST(min(revenue) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(revenue) * 100 AS HUGEINT) / count(revenue), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:top_minor_categories_by_month}} AS s
WHERE revenue IS NOT NULL
GROUP BY sale_month
UNION ALL
SELECT 'category_mix_top_visits' AS report, '' AS series,
       first(CAST(major_name AS VARCHAR) ORDER BY spend DESC, major_name ASC) AS max_key,
       CAST(max(spend) AS DECIMAL(24,2)) AS max_value,
       first(CAST(major_name AS VARCHAR) ORDER BY spend ASC, major_name ASC) AS min_key,
       CAST(min(spend) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(spend) * 100 AS HUGEINT) / count(spend), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:category_mix_top_visits}} AS s
WHERE spend IS NOT NULL
UNION ALL
SELECT 'category_mix_top_spend' AS report, '' AS series,
       first(CAST(major_name AS VARCHAR) ORDER BY spend DESC, major_name ASC) AS max_key,
       CAST(max(spend) AS DECIMAL(24,2)) AS max_value,
       first(CAST(major_name AS VARCHAR) ORDER BY spend ASC, major_name ASC) AS min_key,
       CAST(min(spend) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(spend) * 100 AS HUGEINT) / count(spend), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:category_mix_top_spend}} AS s
WHERE spend IS NOT NULL
UNION ALL
SELECT 'category_mix_top_ticket' AS report, '' AS series,
       first(CAST(major_name AS VARCHAR) ORDER BY spend DESC, major_name ASC) AS max_key,
       CAST(max(spend) AS DECIMAL(24,2)) AS max_value,
       first(CAST(major_name AS VARCHAR) ORDER BY spend ASC, major_name ASC) AS min_key,
       CAST(min(spend) AS DECIMAL(24,2)) AS min_value,
       CAST(round_even(CAST(sum(spend) * 100 AS HUGEINT) / count(spend), 0) / 100 AS DECIMAL(24,2)) AS mean_value
FROM {{query:category_mix_top_ticket}} AS s
WHERE spend IS NOT NULL
