SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(18 AS INTEGER) AS n_columns FROM checkout_lines
