-- Instalment months up to April 2020 in which no payment of the contract is dated.
WITH contract_rows AS (
    SELECT DISTINCT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst
    FROM credit_contracts
),
contracts AS (
    SELECT * FROM contract_rows
    QUALIFY count(*) OVER (PARTITION BY merchant_id, contract_number) = 1
),
months AS (
    SELECT merchant_id, contract_number, inst,
           CAST(date_trunc('month', date_purch) + to_months(CAST(k AS INTEGER)) AS DATE) AS due_month
    FROM contracts, range(0, qu_inst) AS t(k)
)
SELECT merchant_id, contract_number, due_month, inst,
       CAST(row_number() OVER (PARTITION BY merchant_id, contract_number ORDER BY due_month) AS INTEGER) AS missed_so_far
FROM months m
WHERE due_month <= DATE '2020-04-30'
  AND NOT EXISTS (SELECT 1 FROM credit_payments p
                  WHERE p.merchant_id = m.merchant_id AND p.contract_number = m.contract_number
                    AND date_trunc('month', p.date_payment) = m.due_month)
