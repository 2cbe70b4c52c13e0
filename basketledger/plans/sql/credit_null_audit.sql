-- Missing values per column of the raw contract and payment feeds.
SELECT 'credit_contracts' AS table_name, 'contract_number' AS column_name, CAST(count(*) FILTER (WHERE contract_number IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_contracts' AS table_name, 'client_id' AS column_name, CAST(count(*) FILTER (WHERE client_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_contracts' AS table_name, 'phone_id' AS column_name, CAST(count(*) FILTER (WHERE phone_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_contracts' AS table_name, 'color_id' AS column_name, CAST(count(*) FILTER (WHERE color_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_contracts' AS table_name, 'merchant_id' AS column_name, CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_contracts' AS table_name, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_contracts' AS table_name, 'date_purch' AS column_name, CAST(count(*) FILTER (WHERE date_purch IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_contracts' AS table_name, 'qu_inst' AS column_name, CAST(count(*) FILTER (WHERE qu_inst IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_contracts' AS table_name, 'inst' AS column_name, CAST(count(*) FILTER (WHERE inst IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM credit_contracts
UNION ALL
SELECT 'credit_payments', 'merchant_id', CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM credit_payments
UNION ALL
SELECT 'credit_payments', 'contract_number', CAST(count(*) FILTER (WHERE contract_number IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM credit_payments
UNION ALL
SELECT 'credit_payments', 'date_payment', CAST(count(*) FILTER (WHERE date_payment IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM credit_payments
UNION ALL
SELECT 'credit_payments', 'payment', CAST(count(*) FILTER (WHERE payment IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM credit_payments
