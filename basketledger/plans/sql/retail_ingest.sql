-- Till lines with the day serial turned into a date.
SELECT line_seq, DATE '1899-12-30' + date_serial AS sale_date, store_nbr, card, txn, prod_nbr, prod_name, qty, tot_sales FROM basket_lines
