SELECT sale_month, major_name,
       count(*) AS lines,
       count(*) FILTER (WHERE amount < 0) AS return_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(24,2)) AS gross_sales,
       CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(24,2)) AS returned_amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) / count(*) AS line_return_rate,
       CASE WHEN coalesce(sum(amount) FILTER (WHERE amount > 0), 0) <> 0
            THEN CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE)
                 / CAST(sum(amount) FILTER (WHERE amount > 0) AS DOUBLE) END AS amount_return_rate
FROM kept_lines
WHERE major_name IS NOT NULL
GROUP BY sale_month, major_name
