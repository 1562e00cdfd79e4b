SELECT 'invalid_date' AS rule, CAST((SELECT count(*) FROM checkout_lines) - (SELECT count(*) FROM valid_lines) AS BIGINT) AS n_rows
UNION ALL SELECT 'missing_quantity', CAST(count(*) AS BIGINT) FROM valid_lines WHERE quantity IS NULL
UNION ALL SELECT 'nonpositive_quantity', CAST(count(*) AS BIGINT) FROM valid_lines WHERE quantity IS NOT NULL AND quantity <= 0
UNION ALL SELECT 'nonpositive_amount', CAST(count(*) AS BIGINT) FROM valid_lines WHERE quantity IS NOT NULL AND amount <= 0
UNION ALL SELECT 'nonpositive_price', CAST(count(*) AS BIGINT) FROM valid_lines WHERE quantity IS NOT NULL AND unit_price <= 0
UNION ALL SELECT 'zero_amount', CAST(count(*) AS BIGINT) FROM valid_lines WHERE quantity IS NOT NULL AND amount = 0
UNION ALL SELECT 'price_mismatch', CAST(count(*) AS BIGINT) FROM kept_lines
    WHERE unit_price * quantity - amount IS NULL OR abs(unit_price * quantity - amount) > 0
