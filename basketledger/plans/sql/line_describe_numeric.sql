-- Numeric summary with interpolated quartiles of each number column of non-salsa lines.
WITH kept AS (SELECT * FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false))
SELECT 'line_seq' AS column_name, CAST(count(line_seq) AS BIGINT) AS count, avg(CAST(line_seq AS DOUBLE)) AS mean, stddev_samp(CAST(line_seq AS DOUBLE)) AS std, CAST(min(line_seq) AS DOUBLE) AS min, quantile_cont(CAST(line_seq AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(line_seq AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(line_seq AS DOUBLE), 0.75) AS p75, CAST(max(line_seq) AS DOUBLE) AS max FROM kept
UNION ALL
SELECT 'date_serial' AS column_name, CAST(count(date_serial) AS BIGINT) AS count, avg(CAST(date_serial AS DOUBLE)) AS mean, stddev_samp(CAST(date_serial AS DOUBLE)) AS std, CAST(min(date_serial) AS DOUBLE) AS min, quantile_cont(CAST(date_serial AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(date_serial AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(date_serial AS DOUBLE), 0.75) AS p75, CAST(max(date_serial) AS DOUBLE) AS max FROM kept
UNION ALL
SELECT 'store_nbr' AS column_name, CAST(count(store_nbr) AS BIGINT) AS count, avg(CAST(store_nbr AS DOUBLE)) AS mean, stddev_samp(CAST(store_nbr AS DOUBLE)) AS std, CAST(min(store_nbr) AS DOUBLE) AS min, quantile_cont(CAST(store_nbr AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(store_nbr AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(store_nbr AS DOUBLE), 0.75) AS p75, CAST(max(store_nbr) AS DOUBLE) AS max FROM kept
UNION ALL
SELECT 'card' AS column_name, CAST(count(card) AS BIGINT) AS count, avg(CAST(card AS DOUBLE)) AS mean, stddev_samp(CAST(card AS DOUBLE)) AS std, CAST(min(card) AS DOUBLE) AS min, quantile_cont(CAST(card AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(card AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(card AS DOUBLE), 0.75) AS p75, CAST(max(card) AS DOUBLE) AS max FROM kept
UNION ALL
SELECT 'txn' AS column_name, CAST(count(txn) AS BIGINT) AS count, avg(CAST(txn AS DOUBLE)) AS mean, stddev_samp(CAST(txn AS DOUBLE)) AS std, CAST(min(txn) AS DOUBLE) AS min, quantile_cont(CAST(txn AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(txn AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(txn AS DOUBLE), 0.75) AS p75, CAST(max(txn) AS DOUBLE) AS max FROM kept
UNION ALL
SELECT 'prod_nbr' AS column_name, CAST(count(prod_nbr) AS BIGINT) AS count, avg(CAST(prod_nbr AS DOUBLE)) AS mean, stddev_samp(CAST(prod_nbr AS DOUBLE)) AS std, CAST(min(prod_nbr) AS DOUBLE) AS min, quantile_cont(CAST(prod_nbr AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(prod_nbr AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(prod_nbr AS DOUBLE), 0.75) AS p75, CAST(max(prod_nbr) AS DOUBLE) AS max FROM kept
UNION ALL
SELECT 'qty' AS column_name, CAST(count(qty) AS BIGINT) AS count, avg(CAST(qty AS DOUBLE)) AS mean, stddev_samp(CAST(qty AS DOUBLE)) AS std, CAST(min(qty) AS DOUBLE) AS min, quantile_cont(CAST(qty AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(qty AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(qty AS DOUBLE), 0.75) AS p75, CAST(max(qty) AS DOUBLE) AS max FROM kept
UNION ALL
SELECT 'tot_sales' AS column_name, CAST(count(tot_sales) AS BIGINT) AS count, avg(CAST(tot_sales AS DOUBLE)) AS mean, stddev_samp(CAST(tot_sales AS DOUBLE)) AS std, CAST(min(tot_sales) AS DOUBLE) AS min, quantile_cont(CAST(tot_sales AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(tot_sales AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tot_sales AS DOUBLE), 0.75) AS p75, CAST(max(tot_sales) AS DOUBLE) AS max FROM kept
