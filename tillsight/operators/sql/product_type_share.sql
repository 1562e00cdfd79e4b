SELECT product_type, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM (SELECT product_type, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue
      FROM kept_lines WHERE product_type IS NOT NULL GROUP BY product_type) AS t
