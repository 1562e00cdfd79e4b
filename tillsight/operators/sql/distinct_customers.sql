SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM kept_lines
