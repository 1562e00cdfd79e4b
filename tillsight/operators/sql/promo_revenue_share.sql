SELECT sale_month,
       count(*) AS lines,
       count(*) FILTER (WHERE promo = '是') AS promo_lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE promo = '是'), 0) AS DECIMAL(24,2)) AS promo_revenue,
       CASE WHEN coalesce(sum(amount), 0) <> 0
            THEN CAST(coalesce(sum(amount) FILTER (WHERE promo = '是'), 0) AS DOUBLE)
                 / CAST(sum(amount) AS DOUBLE) END AS promo_share
FROM kept_lines
GROUP BY sale_month
