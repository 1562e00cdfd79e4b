SELECT * FROM valid_lines
WHERE quantity IS NOT NULL
  AND unit_price IS DISTINCT FROM 0
  AND amount IS DISTINCT FROM 0
