-- Every non-salsa line of the first buyer of 200 packs.
WITH kept AS (SELECT * FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false)),
flagged AS (SELECT arg_min(card, line_seq) AS card FROM kept WHERE qty = 200)
SELECT k.* FROM kept k WHERE k.card = (SELECT card FROM flagged)
