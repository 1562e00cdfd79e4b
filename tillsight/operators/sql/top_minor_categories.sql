SELECT CAST(row_number() OVER (ORDER BY revenue DESC, minor_name ASC) AS INTEGER) AS rank, minor_name, revenue
FROM (SELECT minor_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue
      FROM kept_lines WHERE minor_name IS NOT NULL GROUP BY minor_name) AS t
QUALIFY rank <= 10
