SELECT sale_month,
       CAST(max(CASE WHEN sale_day = 1 THEN revenue END) AS DECIMAL(24,2)) AS d01,
       CAST(max(CASE WHEN sale_day = 2 THEN revenue END) AS DECIMAL(24,2)) AS d02,
       CAST(max(CASE WHEN sale_day = 3 THEN revenue END) AS DECIMAL(24,2)) AS d03,
       CAST(max(CASE WHEN sale_day = 4 THEN revenue END) AS DECIMAL(24,2)) AS d04,
       CAST(max(CASE WHEN sale_day = 5 THEN revenue END) AS DECIMAL(24,2)) AS d05,
       CAST(max(CASE WHEN sale_day = 6 THEN revenue END) AS DECIMAL(24,2)) AS d06,
       CAST(max(CASE WHEN sale_day = 7 THEN revenue END) AS DECIMAL(24,2)) AS d07,
       CAST(max(CASE WHEN sale_day = 8 THEN revenue END) AS DECIMAL(24,2)) AS d08,
       CAST(max(CASE WHEN sale_day = 9 THEN revenue END) AS DECIMAL(24,2)) AS d09,
       CAST(max(CASE WHEN sale_day = 10 THEN revenue END) AS DECIMAL(24,2)) AS d10,
       CAST(max(CASE WHEN sale_day = 11 THEN revenue END) AS DECIMAL(24,2)) AS d11,
       CAST(max(CASE WHEN sale_day = 12 THEN revenue END) AS DECIMAL(24,2)) AS d12,
       CAST(max(CASE WHEN sale_day = 13 THEN revenue END) AS DECIMAL(24,2)) AS d13,
       CAST(max(CASE WHEN sale_day = 14 THEN revenue END) AS DECIMAL(24,2)) AS d14,
       CAST(max(CASE WHEN sale_day = 15 THEN revenue END) AS DECIMAL(24,2)) AS d15,
       CAST(max(CASE WHEN sale_day = 16 THEN revenue END) AS DECIMAL(24,2)) AS d16,
       CAST(max(CASE WHEN sale_day = 17 THEN revenue END) AS DECIMAL(24,2)) AS d17,
       CAST(max(CASE WHEN sale_day = 18 THEN revenue END) AS DECIMAL(24,2)) AS d18,
       CAST(max(CASE WHEN sale_day = 19 THEN revenue END) AS DECIMAL(24,2)) AS d19,
       CAST(max(CASE WHEN sale_day = 20 THEN revenue END) AS DECIMAL(24,2)) AS d20,
       CAST(max(CASE WHEN sale_day = 21 THEN revenue END) AS DECIMAL(24,2)) AS d21,
       CAST(max(CASE WHEN sale_day = 22 THEN revenue END) AS DECIMAL(24,2)) AS d22,
       CAST(max(CASE WHEN sale_day = 23 THEN revenue END) AS DECIMAL(24,2)) AS d23,
       CAST(max(CASE WHEN sale_day = 24 THEN revenue END) AS DECIMAL(24,2)) AS d24,
       CAST(max(CASE WHEN sale_day = 25 THEN revenue END) AS DECIMAL(24,2)) AS d25,
       CAST(max(CASE WHEN sale_day = 26 THEN revenue END) AS DECIMAL(24,2)) AS d26,
       CAST(max(CASE WHEN sale_day = 27 THEN revenue END) AS DECIMAL(24,2)) AS d27,
       CAST(max(CASE WHEN sale_day = 28 THEN revenue END) AS DECIMAL(24,2)) AS d28,
       CAST(max(CASE WHEN sale_day = 29 THEN revenue END) AS DECIMAL(24,2)) AS d29,
       CAST(max(CASE WHEN sale_day = 30 THEN revenue END) AS DECIMAL(24,2)) AS d30,
       CAST(max(CASE WHEN sale_day = 31 THEN revenue END) AS DECIMAL(24,2)) AS d31
FROM (SELECT sale_month, sale_day, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue FROM kept_lines GROUP BY sale_month, sale_day) AS daily
GROUP BY sale_month
