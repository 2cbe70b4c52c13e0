-- Sales of February to April against what the control store of the seven months before leads one to expect.
WITH kept AS (SELECT * FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false)),
flagged AS (SELECT arg_min(card, line_seq) AS card FROM kept WHERE qty = 200),
clean AS (
    SELECT *, DATE '1899-12-30' + date_serial AS sale_date FROM kept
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
baseline AS (SELECT * FROM monthly WHERE sale_month < DATE '2019-02-01'),
varying AS (SELECT store_nbr FROM baseline GROUP BY store_nbr HAVING min(sales) < max(sales)),
best AS (
    SELECT a.store_nbr, b.store_nbr AS control_store
    FROM baseline a JOIN baseline b ON a.sale_month = b.sale_month AND a.store_nbr <> b.store_nbr
    WHERE a.store_nbr IN (FROM varying) AND b.store_nbr IN (FROM varying)
    GROUP BY a.store_nbr, b.store_nbr
    QUALIFY row_number() OVER (PARTITION BY a.store_nbr ORDER BY round(corr(a.sales, b.sales), 9) DESC, b.store_nbr) = 1
),
totals AS (
    SELECT store_nbr, sum(sales) FILTER (WHERE sale_month < DATE '2019-02-01') AS before,
           sum(sales) FILTER (WHERE sale_month BETWEEN DATE '2019-02-01' AND DATE '2019-04-01') AS in_trial
    FROM monthly GROUP BY store_nbr
),
judged AS (
    SELECT t.store_nbr, b.control_store, t.in_trial AS sales,
           CAST(c.in_trial AS DOUBLE) * CAST(t.before AS DOUBLE) / nullif(CAST(c.before AS DOUBLE), 0) AS expected
    FROM totals t LEFT JOIN best b USING (store_nbr) LEFT JOIN totals c ON c.store_nbr = b.control_store
),
uplifts AS (SELECT *, CAST(sales AS DOUBLE) / nullif(expected, 0) - 1 AS uplift FROM judged)
SELECT *, CASE WHEN uplift IS NOT NULL THEN
           (SELECT count(*) FROM uplifts o WHERE round(abs(o.uplift), 9) >= round(abs(u.uplift), 9)) / (SELECT count(uplift) FROM uplifts) END AS chance
FROM uplifts u
