-- The store whose monthly sales correlate best with each store's own.
WITH kept AS (SELECT * FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false)),
flagged AS (SELECT arg_min(card, line_seq) AS card FROM kept WHERE qty = 200),
clean AS (
    SELECT line_seq, DATE '1899-12-30' + date_serial AS sale_date, store_nbr, card, txn, prod_nbr, prod_name, qty, tot_sales
    FROM kept
    WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.card = kept.card)
),
year_lines AS (SELECT * FROM clean WHERE sale_date BETWEEN DATE '2018-07-01' AND DATE '2019-06-30'),
months AS (SELECT CAST(d AS DATE) AS sale_month FROM range(DATE '2018-07-01', DATE '2019-07-01', INTERVAL 1 MONTH) AS t(d)),
monthly AS (
    SELECT s.store_nbr, m.sale_month, coalesce(sum(l.tot_sales), 0) AS sales
    FROM (SELECT DISTINCT store_nbr FROM year_lines) s CROSS JOIN months m
    LEFT JOIN year_lines l ON l.store_nbr = s.store_nbr AND date_trunc('month', l.sale_date) = m.sale_month
    GROUP BY s.store_nbr, m.sale_month
),
varying AS (SELECT store_nbr FROM monthly GROUP BY store_nbr HAVING min(sales) < max(sales)),
pairs AS (
    SELECT a.store_nbr, b.store_nbr AS control_store, corr(a.sales, b.sales) AS correlation, sum(b.sales) AS control_sales
    FROM monthly a JOIN monthly b ON a.sale_month = b.sale_month AND a.store_nbr <> b.store_nbr
    WHERE a.store_nbr IN (FROM varying) AND b.store_nbr IN (FROM varying)
    GROUP BY a.store_nbr, b.store_nbr
),
best AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY store_nbr ORDER BY round(correlation, 9) DESC, control_store) = 1
),
totals AS (SELECT store_nbr, sum(sales) AS sales FROM monthly GROUP BY store_nbr)
SELECT t.store_nbr, b.control_store, b.correlation,
       CASE WHEN t.sales <> 0 THEN CAST(b.control_sales AS DOUBLE) / CAST(t.sales AS DOUBLE) END AS sales_ratio
FROM totals t LEFT JOIN best b USING (store_nbr)
