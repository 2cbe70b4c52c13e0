-- Distinct baskets and cleaned lines per store and day of the trading year.
WITH kept AS (SELECT * FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false)),
flagged AS (SELECT arg_min(card, line_seq) AS card FROM kept WHERE qty = 200),
clean AS (
    SELECT line_seq, DATE '1899-12-30' + date_serial AS sale_date, store_nbr, card, txn, prod_nbr, prod_name, qty, tot_sales
    FROM kept
    WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.card = kept.card)
),
days AS (SELECT CAST(d AS DATE) AS sale_date FROM range(DATE '2018-07-01', DATE '2019-07-01', INTERVAL 1 DAY) AS t(d)),
stores AS (SELECT DISTINCT store_nbr FROM basket_lines)
SELECT s.store_nbr, d.sale_date, count(DISTINCT c.txn) AS baskets, count(c.line_seq) AS lines
FROM stores s CROSS JOIN days d LEFT JOIN clean c ON c.store_nbr = s.store_nbr AND c.sale_date = d.sale_date
GROUP BY s.store_nbr, d.sale_date
