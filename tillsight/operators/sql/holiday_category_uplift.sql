WITH days AS (
    SELECT count(DISTINCT sale_date) FILTER (sale_month % 100 = 2) AS holiday_days,
           count(DISTINCT sale_date) FILTER (sale_month % 100 <> 2) AS normal_days
    FROM kept_lines
), daily AS (
    SELECT minor_name,
           CAST(coalesce(sum(amount) FILTER (sale_month % 100 = 2), 0) AS DOUBLE) / nullif(any_value(holiday_days), 0) AS holiday_daily,
           CAST(coalesce(sum(amount) FILTER (sale_month % 100 <> 2), 0) AS DOUBLE) / nullif(any_value(normal_days), 0) AS normal_daily
    FROM kept_lines CROSS JOIN days WHERE minor_name IS NOT NULL GROUP BY minor_name
)
SELECT *, CASE WHEN normal_daily > 0 THEN holiday_daily / normal_daily END AS uplift FROM daily
