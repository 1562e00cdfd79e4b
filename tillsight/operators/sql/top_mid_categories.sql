SELECT CAST(row_number() OVER (ORDER BY revenue DESC, mid_name ASC) AS INTEGER) AS rank, mid_name, revenue
FROM (SELECT mid_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue
      FROM kept_lines WHERE mid_name IS NOT NULL GROUP BY mid_name) AS t
QUALIFY rank <= 10
