WITH monthly AS (
    SELECT major_name, sale_month, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue
    FROM kept_lines WHERE major_name IS NOT NULL GROUP BY major_name, sale_month
), keyed AS (
    SELECT *, CAST(CASE WHEN sale_month % 100 = 1 THEN (sale_month // 100 - 1) * 100 + 12
                        WHEN sale_month % 100 BETWEEN 2 AND 12 THEN sale_month - 1 END AS INTEGER) AS prev_month
    FROM monthly
)
SELECT k.major_name, k.sale_month, k.revenue, k.prev_month,
       p.revenue AS prev_revenue,
       CAST(k.revenue - p.revenue AS DECIMAL(24,2)) AS change,
       CASE WHEN p.revenue <> 0 THEN CAST(k.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS change_ratio
FROM keyed k
LEFT JOIN monthly p ON p.major_name = k.major_name AND p.sale_month = k.prev_month
