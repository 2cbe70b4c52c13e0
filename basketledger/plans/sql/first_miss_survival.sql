-- Contracts of each merchant that reach an instalment without a missed month, and miss it.
WITH contract_rows AS (
    SELECT DISTINCT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst
    FROM credit_contracts
),
contracts AS (
    SELECT * FROM contract_rows
    QUALIFY count(*) OVER (PARTITION BY merchant_id, contract_number) = 1
),
instalments AS (
    SELECT c.merchant_id, c.contract_number, k,
           EXISTS (SELECT 1 FROM credit_payments p
                   WHERE p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
                     AND date_trunc('month', p.date_payment) = date_trunc('month', c.date_purch) + to_months(CAST(k - 1 AS INTEGER))) AS paid
    FROM contracts c, range(1, c.qu_inst + 1) AS t(k)
    WHERE c.qu_inst >= 1 AND date_trunc('month', c.date_purch) + to_months(CAST(k - 1 AS INTEGER)) <= DATE '2020-04-30'
),
reached AS (
    SELECT * FROM instalments
    QUALIFY coalesce(bool_and(paid) OVER (PARTITION BY merchant_id, contract_number ORDER BY k
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
steps AS (
    SELECT merchant_id, CAST(k AS INTEGER) AS instalment, count(*) AS at_risk, count(*) FILTER (WHERE NOT paid) AS first_misses
    FROM reached GROUP BY ALL
)
SELECT a.merchant_id, a.instalment, a.at_risk, a.first_misses, product(1 - b.first_misses / b.at_risk) AS surviving
FROM steps a JOIN steps b ON b.merchant_id = a.merchant_id AND b.instalment <= a.instalment
GROUP BY ALL
