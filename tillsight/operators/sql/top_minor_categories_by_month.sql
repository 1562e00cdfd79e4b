SELECT sale_month,
       CAST(row_number() OVER (PARTITION BY sale_month ORDER BY revenue DESC, minor_name ASC) AS INTEGER) AS rank,
       minor_name, revenue
FROM (SELECT sale_month, minor_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue
      FROM kept_lines WHERE minor_name IS NOT NULL GROUP BY sale_month, minor_name) AS t
QUALIFY rank <= 10
