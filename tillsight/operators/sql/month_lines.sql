SELECT * FROM kept_lines WHERE sale_month = 201602
