SELECT * FROM kept_lines WHERE amount < 0
