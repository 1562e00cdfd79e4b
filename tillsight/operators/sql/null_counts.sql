SELECT "column", CAST(n_null AS BIGINT) AS n_null
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM checkout_lines) ON COLUMNS(*) INTO NAME "column" VALUE n_null)
