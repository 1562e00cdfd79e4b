SELECT CAST(row_number() OVER (ORDER BY revenue DESC, major_name ASC) AS INTEGER) AS rank, major_name, revenue
FROM (SELECT major_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue
      FROM kept_lines WHERE major_name IS NOT NULL GROUP BY major_name) AS t
