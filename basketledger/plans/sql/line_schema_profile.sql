-- Position and filled-value count of each till-line column (types as declared).
SELECT 'line_seq' AS column_name, 1 AS position, 'bigint' AS data_type, CAST(count(line_seq) AS BIGINT) AS non_null FROM basket_lines
UNION ALL
SELECT 'date_serial' AS column_name, 2 AS position, 'int' AS data_type, CAST(count(date_serial) AS BIGINT) AS non_null FROM basket_lines
UNION ALL
SELECT 'store_nbr' AS column_name, 3 AS position, 'int' AS data_type, CAST(count(store_nbr) AS BIGINT) AS non_null FROM basket_lines
UNION ALL
SELECT 'card' AS column_name, 4 AS position, 'bigint' AS data_type, CAST(count(card) AS BIGINT) AS non_null FROM basket_lines
UNION ALL
SELECT 'txn' AS column_name, 5 AS position, 'bigint' AS data_type, CAST(count(txn) AS BIGINT) AS non_null FROM basket_lines
UNION ALL
SELECT 'prod_nbr' AS column_name, 6 AS position, 'int' AS data_type, CAST(count(prod_nbr) AS BIGINT) AS non_null FROM basket_lines
UNION ALL
SELECT 'prod_name' AS column_name, 7 AS position, 'string' AS data_type, CAST(count(prod_name) AS BIGINT) AS non_null FROM basket_lines
UNION ALL
SELECT 'qty' AS column_name, 8 AS position, 'int' AS data_type, CAST(count(qty) AS BIGINT) AS non_null FROM basket_lines
UNION ALL
SELECT 'tot_sales' AS column_name, 9 AS position, 'decimal(12,2)' AS data_type, CAST(count(tot_sales) AS BIGINT) AS non_null FROM basket_lines
