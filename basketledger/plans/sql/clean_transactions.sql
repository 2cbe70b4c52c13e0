-- Non-salsa lines without the bulk buyer, dated.
WITH kept AS (SELECT * FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false)),
flagged AS (SELECT arg_min(card, line_seq) AS card FROM kept WHERE qty = 200),
clean AS (
    SELECT line_seq, DATE '1899-12-30' + date_serial AS sale_date, store_nbr, card, txn, prod_nbr, prod_name, qty, tot_sales
    FROM kept
    WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.card = kept.card)
)
SELECT * FROM clean
