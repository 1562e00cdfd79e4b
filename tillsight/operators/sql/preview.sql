SELECT * FROM kept_lines ORDER BY ALL ASC NULLS FIRST LIMIT 5
