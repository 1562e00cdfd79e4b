SELECT * EXCLUDE (major_code, mid_code, minor_code, product_code) FROM checkout_lines
