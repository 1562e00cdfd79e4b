SELECT * FROM kept_lines
WHERE unit_price * quantity - amount IS NULL OR abs(unit_price * quantity - amount) > 0
