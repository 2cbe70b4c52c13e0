-- Contracts that payments without an existing contract were probably meant for.
WITH contract_rows AS (
    SELECT DISTINCT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst
    FROM credit_contracts
),
contracts AS (
    SELECT * FROM contract_rows
    QUALIFY count(*) OVER (PARTITION BY merchant_id, contract_number) = 1
),
orphans AS (
    SELECT row_number() OVER () AS id, * FROM credit_payments p
    WHERE NOT EXISTS (SELECT 1 FROM credit_contracts c WHERE c.merchant_id = p.merchant_id AND c.contract_number = p.contract_number)
),
instalments AS (
    SELECT c.merchant_id, c.contract_number, c.inst, CAST(c.date_purch + to_months(CAST(k AS INTEGER)) AS DATE) AS due
    FROM contracts c, range(0, c.qu_inst) AS t(k)
    WHERE c.qu_inst >= 1 AND c.inst IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM credit_payments p
                      WHERE p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
                        AND date_trunc('month', p.date_payment) = date_trunc('month', c.date_purch + to_months(CAST(k AS INTEGER))))
)
SELECT o.merchant_id, o.contract_number, o.date_payment, o.payment,
       count(DISTINCT i.contract_number) AS candidates,
       arg_min(i.contract_number, (abs(i.due - o.date_payment), i.contract_number)) AS suggested_contract,
       min(abs(i.due - o.date_payment)) AS days_off
FROM orphans o
LEFT JOIN instalments i ON i.merchant_id = o.merchant_id AND i.inst = o.payment AND abs(i.due - o.date_payment) <= 15
GROUP BY o.id, o.merchant_id, o.contract_number, o.date_payment, o.payment
