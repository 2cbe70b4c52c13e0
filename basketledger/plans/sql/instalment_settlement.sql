-- The day on which each instalment was paid off, oldest instalment first.
WITH contract_rows AS (
    SELECT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst,
           count(*) AS copies
    FROM credit_contracts
    GROUP BY ALL
),
keyed AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id, contract_number) AS variants FROM contract_rows
),
contracts AS (
    SELECT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst
    FROM keyed
    WHERE variants = 1
      AND contract_number IS NOT NULL AND client_id IS NOT NULL AND phone_id IS NOT NULL
      AND color_id IS NOT NULL AND merchant_id IS NOT NULL AND qu_inst IS NOT NULL
),
instalments AS (
    SELECT merchant_id, contract_number, inst, date_purch, CAST(unnest(range(1, qu_inst + 1)) AS INTEGER) AS instalment
    FROM contracts
    WHERE qu_inst >= 1 AND inst > 0 AND date_purch IS NOT NULL
),
days AS (
    SELECT merchant_id, contract_number, date_payment,
           sum(sum(payment)) OVER (PARTITION BY merchant_id, contract_number ORDER BY date_payment) AS paid
    FROM credit_payments
    WHERE payment IS NOT NULL AND date_payment <= DATE '2020-04-30'
    GROUP BY merchant_id, contract_number, date_payment
),
settled AS (
    SELECT i.merchant_id, i.contract_number, i.instalment,
           CAST(date_trunc('month', i.date_purch) + to_months(i.instalment - 1) AS DATE) AS due_month,
           min(d.date_payment) AS settled_on
    FROM instalments i
    LEFT JOIN days d ON d.merchant_id = i.merchant_id AND d.contract_number = i.contract_number
     AND d.paid >= i.instalment * i.inst
    GROUP BY ALL
)
SELECT *, CAST(greatest(0, datediff('month', due_month, coalesce(settled_on, DATE '2020-04-30'))) AS INTEGER) AS months_late,
       CASE WHEN settled_on IS NOT NULL THEN 'settled' WHEN due_month <= DATE '2020-04-30' THEN 'overdue' ELSE 'open' END AS status
FROM settled
