WITH weeks AS (
    SELECT minor_name, product_code, date_trunc('week', sale_date) AS week,
           CAST(sum(quantity) AS DOUBLE) AS units, CAST(sum(amount) AS DOUBLE) AS revenue
    FROM kept_product_lines WHERE minor_name IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
), logs AS (
    SELECT minor_name, product_code, ln(units) AS y, ln(revenue / units) AS x FROM weeks WHERE units > 0 AND revenue > 0
), centred AS (
    SELECT minor_name, x - avg(x) OVER product AS x, y - avg(y) OVER product AS y
    FROM logs WINDOW product AS (PARTITION BY minor_name, product_code)
)
SELECT minor_name, CASE WHEN sum(x * x) >= 0.001 THEN round(sum(x * y) / sum(x * x), 6) END AS elasticity, count(*) AS product_weeks
FROM centred GROUP BY minor_name
