SELECT *, CAST(round_even(amount, 0) AS DECIMAL(14,0)) AS amount_r0,
       CAST(round_even(amount, 1) AS DECIMAL(14,1)) AS amount_r1
FROM kept_lines
