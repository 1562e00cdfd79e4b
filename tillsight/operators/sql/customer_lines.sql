SELECT * FROM kept_lines WHERE customer_id = 6200000000000001
