-- Missing values per till-line column after salsa lines are removed.
WITH kept AS (SELECT * FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false))
SELECT 'line_seq' AS column_name, CAST(count(*) FILTER (WHERE line_seq IS NULL) AS BIGINT) AS null_count FROM kept
UNION ALL
SELECT 'date_serial' AS column_name, CAST(count(*) FILTER (WHERE date_serial IS NULL) AS BIGINT) AS null_count FROM kept
UNION ALL
SELECT 'store_nbr' AS column_name, CAST(count(*) FILTER (WHERE store_nbr IS NULL) AS BIGINT) AS null_count FROM kept
UNION ALL
SELECT 'card' AS column_name, CAST(count(*) FILTER (WHERE card IS NULL) AS BIGINT) AS null_count FROM kept
UNION ALL
SELECT 'txn' AS column_name, CAST(count(*) FILTER (WHERE txn IS NULL) AS BIGINT) AS null_count FROM kept
UNION ALL
SELECT 'prod_nbr' AS column_name, CAST(count(*) FILTER (WHERE prod_nbr IS NULL) AS BIGINT) AS null_count FROM kept
UNION ALL
SELECT 'prod_name' AS column_name, CAST(count(*) FILTER (WHERE prod_name IS NULL) AS BIGINT) AS null_count FROM kept
UNION ALL
SELECT 'qty' AS column_name, CAST(count(*) FILTER (WHERE qty IS NULL) AS BIGINT) AS null_count FROM kept
UNION ALL
SELECT 'tot_sales' AS column_name, CAST(count(*) FILTER (WHERE tot_sales IS NULL) AS BIGINT) AS null_count FROM kept
