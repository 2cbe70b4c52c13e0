-- Statement ledger: offsets 0..min(term, 11) joined to payments by date range, first row of a month charged.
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
months AS (
    SELECT c.merchant_id, c.contract_number, c.date_purch, c.qu_inst, c.inst,
           CAST(date_trunc('month', c.date_purch) + to_months(t.k) AS DATE) AS due
    FROM contracts c, range(0, 12) AS t(k)
    WHERE c.date_purch IS NOT NULL AND c.qu_inst >= t.k
),
matched AS (
    SELECT m.*, p.date_payment, p.payment
    FROM (SELECT * FROM months WHERE due < DATE '2020-04-30') m
    LEFT JOIN credit_payments p
      ON p.merchant_id = m.merchant_id AND p.contract_number = m.contract_number
     AND p.date_payment >= m.due AND p.date_payment < m.due + INTERVAL 1 MONTH
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, contract_number, due ORDER BY date_payment ASC NULLS FIRST, payment ASC NULLS FIRST) AS rn
    FROM matched
)
SELECT merchant_id, contract_number, CAST(year(due) AS INTEGER) AS due_year, CAST(month(due) AS INTEGER) AS due_month,
       CAST(CASE WHEN rn = 1 AND month(date_purch) + qu_inst - 1 >= month(due) THEN inst ELSE 0 END AS INTEGER) AS amount_due,
       date_payment, CAST(coalesce(payment, 0) AS INTEGER) AS paid
FROM numbered
