WITH monthly AS (
    SELECT major_name, product_code, date_trunc('month', sale_date) AS month,
           CAST(sum(quantity) AS DOUBLE) AS q, coalesce(sum(amount), 0) AS r
    FROM kept_product_lines WHERE major_name IS NOT NULL GROUP BY ALL
), following AS (
    SELECT major_name, product_code, month + INTERVAL 1 MONTH AS month, q AS q0, r AS r0 FROM monthly
), paired AS (
    SELECT major_name, product_code, month, coalesce(q, 0) AS q, coalesce(r, 0) AS r, coalesce(q0, 0) AS q0, coalesce(r0, 0) AS r0
    FROM monthly FULL JOIN following USING (major_name, product_code, month)
), judged AS (
    SELECT *, CAST(r AS DOUBLE) AS rd, CAST(r0 AS DOUBLE) AS r0d, q > 0 AND r > 0 AND q0 > 0 AND r0 > 0 AS in_both
    FROM paired
    WHERE month > (SELECT date_trunc('month', min(sale_date)) FROM kept_product_lines)
      AND month <= (SELECT max(sale_date) FROM kept_product_lines)
)
SELECT CAST(year(month) * 100 + month(month) AS INTEGER) AS month, major_name,
       CAST(sum(r) AS DECIMAL(24,2)) AS revenue,
       CAST(sum(r0) AS DECIMAL(24,2)) AS previous_revenue,
       round(coalesce(sum((q - q0) * r0d / q0) FILTER (in_both), 0), 6) AS units_effect,
       round(coalesce(sum(rd - q * r0d / q0) FILTER (in_both), 0), 6) AS price_effect,
       round(coalesce(sum(rd - r0d) FILTER (NOT in_both), 0), 6) AS range_effect
FROM judged GROUP BY judged.month, major_name
