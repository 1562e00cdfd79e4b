WITH arrived AS (
    SELECT CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS month, amount,
           CAST(greatest(date_diff('day', last_day(sale_date), CAST(received_at AS DATE)), 0) AS INTEGER) AS days_after
    FROM kept_product_lines
), days AS (
    SELECT DISTINCT month, days_after FROM arrived
)
SELECT d.month, d.days_after,
       CAST(coalesce(sum(amount) FILTER (a.days_after <= d.days_after), 0) AS DECIMAL(24,2)) AS revenue_so_far,
       CASE WHEN sum(amount) <> 0
            THEN CAST(coalesce(sum(amount) FILTER (a.days_after <= d.days_after), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS completeness
FROM days d JOIN arrived a USING (month) GROUP BY d.month, d.days_after
