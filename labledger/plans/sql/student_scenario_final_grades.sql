SELECT * FROM v1_out
