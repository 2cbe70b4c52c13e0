-- Missed months, paid and debt per contract from the expanded reconciliation.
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
register AS (
    SELECT CAST(merchant_id AS VARCHAR) || '-' || CAST(contract_number AS VARCHAR) AS code,
           merchant_id, contract_number, qu_inst, inst, date_purch
    FROM contracts
),
schedule AS (
    SELECT r.*, CAST(date_trunc('month', r.date_purch) + to_months(t.k) AS DATE) AS due_date
    FROM register r, range(0, 12) AS t(k)
    WHERE r.qu_inst IN (6, 12) AND r.date_purch IS NOT NULL AND t.k < r.qu_inst
),
reconciled AS (
    SELECT DISTINCT s.code, s.merchant_id, s.contract_number, s.qu_inst, s.inst, s.date_purch, s.due_date,
           p.date_payment, p.payment
    FROM schedule s
    LEFT JOIN credit_payments p
      ON p.merchant_id = s.merchant_id AND p.contract_number = s.contract_number
     AND p.date_payment >= s.due_date AND p.date_payment < s.due_date + INTERVAL 1 MONTH
    WHERE s.due_date BETWEEN DATE '2018-01-01' AND DATE '2020-04-30'
),
reconcile AS (
    SELECT *, CASE WHEN date_payment IS NULL THEN 1 ELSE 0 END AS delay_months,
           CAST(qu_inst AS BIGINT) * inst AS total_due
    FROM reconciled
),
delinquency AS (
    SELECT code, CAST(sum(delay_months) AS BIGINT) AS missed_months,
           CAST(sum(payment) AS BIGINT) AS total_paid,
           CAST(max(total_due) - sum(payment) AS BIGINT) AS debt
    FROM reconcile
    GROUP BY code
)
SELECT * FROM delinquency
