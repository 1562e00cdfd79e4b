SELECT 'monthly_revenue' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:monthly_revenue}} AS s
UNION ALL
SELECT 'day_of_month_average' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:day_of_month_average}} AS s
UNION ALL
SELECT 'daily_revenue_by_month' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:daily_revenue_by_month}} AS s
UNION ALL
SELECT 'day_of_month_average_excluding' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:day_of_month_average_excluding}} AS s
UNION ALL
SELECT 'weekly_revenue' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:weekly_revenue}} AS s
UNION ALL
SELECT 'product_type_share' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:product_type_share}} AS s
UNION ALL
SELECT 'major_category_ranking' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:major_category_ranking}} AS s
UNION ALL
SELECT 'top_mid_categories' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:top_mid_categories}} AS s
UNION ALL
SELECT 'top_minor_categories' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:top_minor_categories}} AS s
UNION ALL
SELECT 'top_minor_categories_by_month' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:top_minor_categories_by_month}} AS s
UNION ALL
SELECT 'category_mix_top_visits' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:category_mix_top_visits}} AS s
UNION ALL
SELECT 'category_mix_top_spend' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:category_mix_top_spend}} AS s
UNION ALL
SELECT 'category_mix_top_ticket' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM {{query:category_mix_top_ticket}} AS s
UNION ALL
SELECT 'cluster_category_ranking', CAST(3 * count(DISTINCT major_name) AS BIGINT) FROM kept_lines WHERE major_name IS NOT NULL
