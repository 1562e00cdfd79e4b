SELECT *, CAST(strptime(CAST(sale_ymd AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date
FROM checkout_lines
WHERE sale_ymd BETWEEN 10000101 AND 99991231
  AND try_strptime(CAST(sale_ymd AS VARCHAR), '%Y%m%d') IS NOT NULL
